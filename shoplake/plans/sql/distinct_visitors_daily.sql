-- Distinct customers and sessions and rows per local event date.
SELECT event_date, count(DISTINCT customer_id) AS visitors, count(DISTINCT session_id) AS sessions,
       count(*) AS events
FROM silver_events GROUP BY event_date
