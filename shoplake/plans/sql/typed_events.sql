-- Typed events from event_lines: one row per non-blank line of .json files;
-- a line that is not one JSON object gives all-NULL fields; customer_id a
-- JSON integer in 32-bit range; offset-free times are wall clock in
-- America/Sao_Paulo, 'Z' and +hh:mm offsets are honoured.
event_data AS (
    SELECT delivery_file, line_no, arrival_ts, line,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
    FROM event_lines
    WHERE delivery_file LIKE '%.json' AND NOT regexp_matches(line, '^[ \t\r\n]*$')
),
event_text AS (
    SELECT delivery_file, line_no, arrival_ts, line, j,
           j ->> '$.event_time' AS t,
           CASE WHEN json_type(j, '$.customer_id') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(j ->> '$.customer_id' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                THEN CAST(j ->> '$.customer_id' AS INTEGER) END AS customer_id,
           j ->> '$.page' AS page, j ->> '$.channel' AS channel,
           j ->> '$.device' AS device, j ->> '$.session_id' AS session_id
    FROM event_data
),
typed_events AS (
    SELECT delivery_file, line_no, arrival_ts, line, j, t AS event_time_text,
           CASE
             WHEN NOT regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?$')
               THEN NULL
             WHEN t LIKE '%Z'
               THEN TRY_STRPTIME(replace(t[1:-2], 'T', ' ') || '+00:00', ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z'])
             WHEN regexp_matches(t, '[+-]\d{2}:\d{2}$')
               THEN TRY_STRPTIME(replace(t, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z'])
             ELSE timezone('America/Sao_Paulo',
                           TRY_STRPTIME(replace(t, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']))
           END AS event_time,
           customer_id, page, channel, device, session_id
    FROM event_text
),
silver_events AS (
    SELECT event_time, customer_id, page, channel, device, session_id,
           CAST(timezone('America/Sao_Paulo', event_time) AS DATE) AS event_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY event_time, customer_id, page, session_id
              ORDER BY channel ASC NULLS LAST, device ASC NULLS LAST) AS rn
          FROM typed_events)
    WHERE rn = 1
)
