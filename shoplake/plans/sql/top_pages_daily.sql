-- The ten most viewed page keys per day.
SELECT event_date, CAST(rank AS INTEGER) AS rank, page, views FROM (
    SELECT event_date, page_key AS page, count(*) AS views,
           row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, page_key) AS rank
    FROM keyed_events WHERE event_date IS NOT NULL AND page_key IS NOT NULL
    GROUP BY event_date, page_key)
WHERE rank <= 10
