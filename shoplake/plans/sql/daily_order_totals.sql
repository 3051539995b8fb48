-- Orders, revenue and priced orders per order date, and whether events exist that day.
SELECT o.order_date, count(*) AS orders, sum(total_amount) AS revenue, count(total_amount) AS priced_orders,
       bool_or(e.event_date IS NOT NULL) AS has_events
FROM silver_orders o
LEFT JOIN (SELECT DISTINCT event_date FROM silver_events WHERE event_date IS NOT NULL) e
  ON o.order_date = e.event_date
GROUP BY o.order_date
