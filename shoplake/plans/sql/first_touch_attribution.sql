-- Orders credited to the channel of each customer's first visit.
SELECT channel, count(DISTINCT cid) AS customers, count(*) AS orders, coalesce(sum(total_amount), 0.0) AS revenue
FROM (SELECT a.cid, a.total_amount,
             CASE WHEN f.cid IS NULL THEN 'direct'
                  ELSE coalesce(nullif(lower(regexp_replace(f.channel, '^\s+|\s+$', '', 'g')), ''), 'unknown') END AS channel
      FROM attributable a
      LEFT JOIN (SELECT cid, channel FROM (
                   SELECT *, row_number() OVER (PARTITION BY cid ORDER BY event_time, channel NULLS LAST) AS rn
                   FROM touches) WHERE rn = 1) f ON a.cid = f.cid)
GROUP BY channel
