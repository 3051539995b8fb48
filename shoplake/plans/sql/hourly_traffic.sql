-- Rows, customers and sessions per local date and hour.
SELECT event_date, CAST(hour(timezone('America/Sao_Paulo', event_time)) AS INTEGER) AS hour,
       count(*) AS events, count(DISTINCT customer_id) AS visitors, count(DISTINCT session_id) AS sessions
FROM silver_events WHERE event_time IS NOT NULL GROUP BY ALL
