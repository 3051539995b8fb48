-- Cumulative orders and revenue by order date.
SELECT order_date, CAST(sum(orders) OVER w AS BIGINT) AS orders_to_date,
       sum(coalesce(revenue, 0.0)) OVER w AS revenue_to_date
FROM (SELECT order_date, count(*) AS orders, sum(total_amount) AS revenue
      FROM silver_orders WHERE order_date IS NOT NULL GROUP BY order_date)
WINDOW w AS (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
