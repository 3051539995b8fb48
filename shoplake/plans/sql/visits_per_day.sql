-- Event rows per local event date.
SELECT event_date, count(*) AS visits FROM silver_events GROUP BY event_date
