-- Per order and run date: new, same or changed against the previous run date's version.
SELECT order_id, run_date,
       CASE WHEN rn_day = 1 THEN 'new'
            WHEN order_date IS NOT DISTINCT FROM p_date AND customer_id IS NOT DISTINCT FROM p_cust
             AND sales_channel IS NOT DISTINCT FROM p_chan AND total_amount IS NOT DISTINCT FROM p_amt
            THEN 'same' ELSE 'changed' END AS change,
       CASE WHEN rn_day = 1 THEN NULL ELSE p_amt END AS old_amount, total_amount
FROM (SELECT *, row_number() OVER w AS rn_day, lag(order_date) OVER w AS p_date,
             lag(customer_id) OVER w AS p_cust, lag(sales_channel) OVER w AS p_chan,
             lag(total_amount) OVER w AS p_amt
      FROM (SELECT * FROM (
                SELECT *, row_number() OVER (PARTITION BY order_id, run_date
                          ORDER BY is_retry DESC, file_path DESC, line_no DESC) AS rn
                FROM (SELECT *, TRY_CAST(nullif(regexp_extract(file_path, '(?:^|/)landing/batch/orders/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS run_date,
                             file_path LIKE '%/retry/%' AS is_retry
                      FROM typed_orders WHERE order_id IS NOT NULL))
            WHERE rn = 1)
      WINDOW w AS (PARTITION BY order_id ORDER BY run_date ASC NULLS FIRST))
