-- Carts of rebuilt sessions without an order by the customer on the cart's local date or the day after.
SELECT customer_id, timezone('UTC', session_start) AS session_start, timezone('UTC', cart_time) AS cart_time, reached_checkout, products
FROM (SELECT customer_id, min(event_time) AS session_start, max(event_time) FILTER (page_key = '/cart') AS cart_time,
             coalesce(bool_or(page_key = '/checkout'), false) AS reached_checkout,
             coalesce(list_sort(list(DISTINCT TRY_CAST(page_key[10:] AS BIGINT)) FILTER (regexp_matches(page_key, '^/product/\d+$'))), []) AS products
      FROM (SELECT *, sum(CASE WHEN gap <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                          OVER (PARTITION BY customer_id ORDER BY event_time) AS session_no
            FROM (SELECT *, event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS gap
                  FROM keyed_events WHERE customer_id IS NOT NULL AND event_time IS NOT NULL))
      GROUP BY customer_id, session_no) s
WHERE cart_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM attributable a
    WHERE a.cid = s.customer_id AND a.order_date - CAST(timezone('America/Sao_Paulo', s.cart_time) AS DATE) IN (0, 1))
