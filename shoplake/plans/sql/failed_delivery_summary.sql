-- Failure records per local failure date and error code: attempts, undecodable and redelivered.
SELECT failure_date, error_code, count(*) AS records, CAST(max(attempts_made) AS INTEGER) AS max_attempts,
       count(*) FILTER (WHERE text IS NULL) AS undecodable,
       count(*) FILTER (WHERE text IS NOT NULL AND text IN (SELECT line FROM event_lines)) AS redelivered
FROM (SELECT CAST(timezone('America/Sao_Paulo', arrival_ts) AS DATE) AS failure_date, error_code, attempts_made,
             CASE WHEN regexp_matches(raw, '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')
                  THEN TRY(decode(from_base64(raw))) END AS text
      FROM (SELECT *, regexp_replace(raw_data, '\s', '', 'g') AS raw FROM delivery_failures))
GROUP BY ALL
