-- Orders per month and days since the customer's first visit.
SELECT CAST(date_trunc('month', a.order_date) AS DATE) AS month,
       CAST(a.order_date - f.first_visit AS INTEGER) AS lag_days, count(*) AS orders
FROM attributable a
JOIN (SELECT customer_id AS cid, min(event_date) AS first_visit FROM silver_events
      WHERE customer_id IS NOT NULL AND event_date IS NOT NULL GROUP BY customer_id) f USING (cid)
WHERE f.first_visit <= a.order_date
GROUP BY ALL
