-- Typed orders failing validation, with every failing rule in rule order.
SELECT file_path, line_no, order_id, reasons FROM (
    SELECT file_path, line_no, order_id,
           list_filter([CASE WHEN order_id IS NULL THEN 'missing_id' END,
                        CASE WHEN fields[2] IS NOT NULL AND order_date IS NULL THEN 'bad_date' END,
                        CASE WHEN fields[2] IS NULL THEN 'missing_date' END,
                        CASE WHEN fields[5] IS NOT NULL AND total_amount IS NULL THEN 'bad_amount' END,
                        CASE WHEN fields[5] IS NULL THEN 'missing_amount' END],
                       lambda r: r IS NOT NULL) AS reasons
    FROM typed_orders)
WHERE len(reasons) > 0
