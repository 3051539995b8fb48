-- The first 20 typed orders by date, numeric id, then every column.
SELECT CAST(rank AS INTEGER) AS rank, order_id, order_date, customer_id, sales_channel, total_amount FROM (
    SELECT *, row_number() OVER (ORDER BY order_date NULLS LAST,
        CASE WHEN regexp_matches(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
             THEN CAST(regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS DECIMAL(38,0)) END NULLS LAST,
        order_id NULLS LAST, customer_id NULLS LAST, sales_channel NULLS LAST, total_amount NULLS LAST) AS rank
    FROM typed_orders)
WHERE rank <= 20
