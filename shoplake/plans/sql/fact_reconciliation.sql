-- The fact tied back to silver.
SELECT (SELECT count(*) FROM silver_events) AS silver_events,
       (SELECT count(*) FROM silver_orders) AS silver_orders,
       (SELECT count(*) FROM silver_events) AS fact_visits,
       (SELECT count(*) FROM silver_orders o WHERE o.order_date IN (SELECT event_date FROM silver_events)) AS fact_orders,
       (SELECT count(*) FROM silver_orders o WHERE o.order_date IS NOT NULL
          AND o.order_date NOT IN (SELECT event_date FROM silver_events WHERE event_date IS NOT NULL)) AS orders_without_event_day,
       (SELECT count(*) FROM silver_orders WHERE order_date IS NULL) AS undated_orders
