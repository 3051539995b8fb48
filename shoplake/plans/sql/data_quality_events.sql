-- Object lines, missing and untypable values per event field, and unparseable lines.
SELECT field, CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing,
       CAST(invalid AS BIGINT) AS invalid
FROM (
    SELECT f.field,
           count(*) FILTER (WHERE j IS NOT NULL) AS rows,
           count(*) FILTER (WHERE j IS NOT NULL AND coalesce(json_type(j, '$.' || f.field), 'NULL') = 'NULL') AS missing,
           count(*) FILTER (WHERE j IS NOT NULL AND coalesce(json_type(j, '$.' || f.field), 'NULL') <> 'NULL'
                            AND ((f.field = 'event_time' AND event_time IS NULL)
                                 OR (f.field = 'customer_id' AND customer_id IS NULL))) AS invalid
    FROM typed_events,
         (VALUES ('event_time'), ('customer_id'), ('page'), ('channel'), ('device'), ('session_id')) AS f(field)
    GROUP BY f.field
    UNION ALL
    SELECT '_line', count(*), 0, count(*) FILTER (WHERE j IS NULL) FROM typed_events)
