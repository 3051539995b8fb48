-- Top-level fields of event lines that are JSON objects.
SELECT field, count(*) AS lines, min(d) AS first_arrival_date,
       field IN ('event_time', 'customer_id', 'page', 'channel', 'device', 'session_id') AS known
FROM (SELECT CAST(timezone('America/Sao_Paulo', arrival_ts) AS DATE) AS d,
             unnest(list_distinct(json_keys(line))) AS field
      FROM event_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT')
GROUP BY field
