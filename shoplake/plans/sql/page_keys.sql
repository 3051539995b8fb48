-- Silver events with their normalised page key.
keyed_events AS (
    SELECT *, CASE WHEN k2 <> '' THEN k2 END AS page_key
    FROM (SELECT *, CASE WHEN k1 <> '/' AND k1 LIKE '%/' THEN k1[1:-2] ELSE k1 END AS k2
          FROM (SELECT *, split_part(lower(regexp_replace(page, '^\s+|\s+$', '', 'g')), '?', 1) AS k1
                FROM silver_events))
),
product_views AS (
    SELECT *, CAST(page_key[10:] AS BIGINT) AS product_id
    FROM keyed_events WHERE regexp_matches(page_key, '^/product/\d+$')
)
