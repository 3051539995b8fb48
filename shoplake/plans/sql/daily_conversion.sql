-- The daily conversion fact: one row per silver event date (NULL included).
SELECT e.event_date, e.daily_visits,
       CAST(coalesce(o.daily_orders, 0) AS BIGINT) AS daily_orders,
       coalesce(o.daily_revenue, 0.0) AS daily_revenue,
       CASE WHEN coalesce(o.daily_orders, 0) > 0 THEN coalesce(o.daily_revenue, 0.0) / o.daily_orders ELSE 0.0 END AS avg_order_value,
       coalesce(o.daily_orders, 0) / e.daily_visits AS daily_conversion_rate,
       sum(coalesce(o.daily_orders, 0)) OVER () / sum(e.daily_visits) OVER () AS overall_conversion_rate,
       DATE '2024-06-10' AS inserted_at
FROM (SELECT event_date, count(*) AS daily_visits FROM silver_events GROUP BY event_date) e
LEFT JOIN (SELECT order_date, count(*) AS daily_orders, sum(total_amount) AS daily_revenue
           FROM silver_orders WHERE order_date IS NOT NULL GROUP BY order_date) o
  ON e.event_date = o.order_date
