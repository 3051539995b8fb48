-- Per day, first-time and returning customers.
SELECT a.event_date,
       count(*) FILTER (WHERE a.event_date = f.first_date) AS new_visitors,
       count(*) FILTER (WHERE a.event_date > f.first_date) AS returning_visitors
FROM (SELECT DISTINCT customer_id, event_date FROM silver_events
      WHERE customer_id IS NOT NULL AND event_date IS NOT NULL) a
JOIN (SELECT customer_id, min(event_date) AS first_date FROM silver_events
      WHERE customer_id IS NOT NULL AND event_date IS NOT NULL GROUP BY customer_id) f USING (customer_id)
GROUP BY a.event_date
