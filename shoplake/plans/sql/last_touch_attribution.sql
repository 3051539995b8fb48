-- Orders credited to the channel of the customer's last visit on or before the order date.
SELECT order_date, channel, count(*) AS orders, coalesce(sum(total_amount), 0.0) AS revenue
FROM (SELECT a.order_date, a.total_amount,
             CASE WHEN t.cid IS NULL THEN 'direct'
                  ELSE coalesce(nullif(lower(regexp_replace(t.channel, '^\s+|\s+$', '', 'g')), ''), 'unknown') END AS channel
      FROM attributable a
      LEFT JOIN (SELECT * FROM (
          SELECT a2.order_id, t2.cid, t2.channel,
                 row_number() OVER (PARTITION BY a2.order_id ORDER BY t2.event_time DESC, t2.channel ASC NULLS LAST) AS rn
          FROM attributable a2
          JOIN touches t2 ON t2.cid = a2.cid AND t2.event_date <= a2.order_date) WHERE rn = 1) t
        ON a.order_id IS NOT DISTINCT FROM t.order_id)
GROUP BY order_date, channel
