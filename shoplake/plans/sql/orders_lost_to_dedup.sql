-- Distinct orders (id, date, trimmed customer) of which silver orders hold no row.
SELECT order_id, order_date, customer, count(DISTINCT run_date) AS run_dates,
       first(total_amount ORDER BY run_date DESC NULLS LAST, is_retry DESC, file_path DESC, line_no DESC) AS total_amount
FROM (SELECT *, nullif(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS customer, file_path LIKE '%/retry/%' AS is_retry,
             TRY_CAST(nullif(regexp_extract(file_path, '(?:^|/)landing/batch/orders/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS run_date
      FROM typed_orders) t
WHERE NOT EXISTS (SELECT 1 FROM silver_orders s
                  WHERE s.order_id IS NOT DISTINCT FROM t.order_id AND s.order_date IS NOT DISTINCT FROM t.order_date
                    AND nullif(regexp_replace(s.customer_id, '^\s+|\s+$', '', 'g'), '') IS NOT DISTINCT FROM t.customer)
GROUP BY order_id, order_date, customer
