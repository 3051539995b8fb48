-- Share of each day's visitors who ordered that day.
SELECT v.event_date, count(*) AS visitors, count(b.cid) AS buyers, count(b.cid) / count(*) AS buyer_rate
FROM (SELECT DISTINCT event_date, CAST(customer_id AS VARCHAR) AS cid FROM silver_events
      WHERE customer_id IS NOT NULL AND event_date IS NOT NULL) v
LEFT JOIN (SELECT DISTINCT order_date, regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS cid
           FROM silver_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL) b
  ON v.event_date = b.order_date AND v.cid = b.cid
GROUP BY v.event_date
