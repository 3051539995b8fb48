-- Lifetime order summary per trimmed customer key.
SELECT customer_key AS customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       count(*) AS orders, coalesce(sum(total_amount), 0.0) AS revenue,
       coalesce(sum(total_amount), 0.0) / count(*) AS avg_order_value
FROM keyed_orders GROUP BY customer_key
