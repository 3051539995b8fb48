-- Orders and revenue of each order date before and after every drop that changed them, from
-- the whole current-orders table as it stood after each run date.
SELECT run_date, order_date, orders_before, orders_after, revenue_before, revenue_after
FROM (
    WITH dated AS (
        SELECT *, TRY_CAST(nullif(regexp_extract(file_path, '(?:^|/)landing/batch/orders/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS run_date
        FROM typed_orders WHERE order_id IS NOT NULL
    ),
    versions AS (
        SELECT *, lead(run_date) OVER w AS until, lag(order_date) OVER w AS p_date, lag(total_amount) OVER w AS p_amount,
               row_number() OVER w = 1 AS is_new
        FROM (SELECT * FROM dated WHERE run_date IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY order_id, run_date
                                         ORDER BY file_path LIKE '%/retry/%' DESC, file_path DESC, line_no DESC) = 1)
        WINDOW w AS (PARTITION BY order_id ORDER BY run_date)
    ),
    changed AS (
        SELECT run_date, order_date FROM versions
        WHERE is_new OR order_date IS DISTINCT FROM p_date OR total_amount IS DISTINCT FROM p_amount
        UNION
        SELECT run_date, p_date FROM versions
        WHERE NOT is_new AND (order_date IS DISTINCT FROM p_date OR total_amount IS DISTINCT FROM p_amount)
    )
    SELECT c.run_date, c.order_date,
           count(*) FILTER (v.run_date < c.run_date AND (v.until IS NULL OR v.until >= c.run_date)) AS orders_before,
           count(*) FILTER (v.run_date <= c.run_date AND (v.until IS NULL OR v.until > c.run_date)) AS orders_after,
           coalesce(sum(v.total_amount) FILTER (v.run_date < c.run_date AND (v.until IS NULL OR v.until >= c.run_date)), 0.0) AS revenue_before,
           coalesce(sum(v.total_amount) FILTER (v.run_date <= c.run_date AND (v.until IS NULL OR v.until > c.run_date)), 0.0) AS revenue_after
    FROM changed c JOIN versions v ON v.order_date IS NOT DISTINCT FROM c.order_date
    GROUP BY c.run_date, c.order_date)
