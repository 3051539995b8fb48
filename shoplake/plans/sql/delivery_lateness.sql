-- Lines, timed lines, day-late and early lines and the largest lag per local arrival date.
SELECT arrival_date, count(*) AS lines, count(lag) AS timed,
       count(*) FILTER (WHERE lag > 86400000000) AS late_1d, count(*) FILTER (WHERE lag < 0) AS early,
       max(lag) / 3600000000.0 AS max_lag_hours
FROM (SELECT CAST(timezone('America/Sao_Paulo', arrival_ts) AS DATE) AS arrival_date,
             epoch_us(arrival_ts) - epoch_us(event_time) AS lag
      FROM typed_events
      UNION ALL
      SELECT CAST(timezone('America/Sao_Paulo', arrival_ts) AS DATE), NULL
      FROM event_lines
      WHERE NOT (delivery_file LIKE '%.json' AND NOT regexp_matches(line, '^[ \t\r\n]*$')))
GROUP BY arrival_date
