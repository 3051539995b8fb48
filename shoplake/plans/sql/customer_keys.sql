-- Silver orders keyed by trimmed customer text, and attributable orders.
keyed_orders AS (
    SELECT *, regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS customer_key FROM silver_orders
    WHERE regexp_replace(customer_id, '^\s+|\s+$', '', 'g') <> ''
),
attributable AS (
    SELECT order_id, CAST(k AS INTEGER) AS cid, order_date, total_amount
    FROM (SELECT *, regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS k FROM silver_orders)
    WHERE order_date IS NOT NULL AND regexp_matches(k, '^[+-]?\d+$')
      AND TRY_CAST(k AS HUGEINT) BETWEEN -2147483648 AND 2147483647
),
touches AS (
    SELECT customer_id AS cid, event_time, event_date, channel FROM silver_events
    WHERE customer_id IS NOT NULL AND event_time IS NOT NULL AND event_date IS NOT NULL
)
