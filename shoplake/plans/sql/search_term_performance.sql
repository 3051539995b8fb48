-- Searches per term, and the sessions in which a product view or a checkout followed one.
SELECT term, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM product_views p WHERE p.session_id = s.session_id AND p.event_time >= s.event_time)
                           THEN session_id END) AS product_sessions,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM keyed_events c WHERE c.session_id = s.session_id AND c.page_key = '/checkout'
                                        AND c.event_time >= s.event_time) THEN session_id END) AS checkout_sessions
FROM (SELECT session_id, event_time,
             regexp_replace(trim(regexp_replace(split_part(p[11:], '&', 1), '/+$', ''), E' \t\n\r\f\v'), '\s+', ' ', 'g') AS term
      FROM (SELECT *, lower(regexp_replace(page, '^\s+|\s+$', '', 'g')) AS p FROM silver_events)
      WHERE p LIKE '/search?q=%') s
WHERE term <> ''
GROUP BY term
