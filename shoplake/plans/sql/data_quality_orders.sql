-- Missing, invalid and padded values per order field (raw CSV text).
SELECT column_name, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL OR v = '') AS nulls,
       count(*) FILTER (WHERE column_name IN ('order_date', 'total_amount') AND v IS NOT NULL AND v <> '' AND NOT ok) AS invalid,
       count(*) FILTER (WHERE v <> regexp_replace(v, '^\s+|\s+$', '', 'g')) AS padded
FROM (SELECT fields AS f, order_date, total_amount FROM typed_orders),
     LATERAL (VALUES ('order_id', f[1], true), ('order_date', f[2], order_date IS NOT NULL),
                     ('customer_id', f[3], true), ('sales_channel', f[4], true),
                     ('total_amount', f[5], total_amount IS NOT NULL)) AS x(column_name, v, ok)
GROUP BY column_name
