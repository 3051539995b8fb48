-- The last version of every order id when drops merge in run-date order, main files before retries.
SELECT order_id, order_date, customer_id, sales_channel, total_amount, run_date, file_path FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
              ORDER BY run_date DESC NULLS LAST, is_retry DESC, file_path DESC, line_no DESC) AS rn
    FROM (SELECT *, TRY_CAST(nullif(regexp_extract(file_path, '(?:^|/)landing/batch/orders/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS run_date,
                 file_path LIKE '%/retry/%' AS is_retry
          FROM typed_orders WHERE order_id IS NOT NULL))
WHERE rn = 1
