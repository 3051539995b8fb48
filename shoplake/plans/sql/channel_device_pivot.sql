-- Daily rows per normalised channel with a count column per device.
SELECT event_date, channel,
       count(*) FILTER (WHERE d = 'mobile') AS mobile,
       count(*) FILTER (WHERE d = 'desktop') AS desktop,
       count(*) FILTER (WHERE d = 'tablet') AS tablet,
       count(*) FILTER (WHERE d IS NULL OR d NOT IN ('mobile', 'desktop', 'tablet')) AS other
FROM (SELECT event_date,
             coalesce(nullif(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS channel,
             lower(regexp_replace(device, '^\s+|\s+$', '', 'g')) AS d
      FROM silver_events WHERE event_date IS NOT NULL)
GROUP BY event_date, channel
