-- Typed orders from order_lines, one row per physical line (copies of a
-- line collapse as they do when the files land): data lines of .csv files split by position
-- (standard quoting), empty fields NULL, amount a plain decimal number,
-- date an exact yyyy-MM-dd calendar date.
order_data AS (
    SELECT file_path, line_no,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
    FROM (SELECT DISTINCT file_path, line_no, line FROM order_lines)
    WHERE file_path LIKE '%.csv' AND line_no > 1 AND NOT regexp_matches(line, '^\s*$')
),
order_fields AS (
    SELECT file_path, line_no,
           list_transform(raw, lambda f: CASE
               WHEN f = '' OR f = '""' THEN NULL
               WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"')
               ELSE f END) AS f
    FROM order_data
),
typed_orders AS (
    SELECT file_path, line_no,
           f[1] AS order_id,
           CASE WHEN regexp_matches(f[2], '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(f[2] AS DATE) END
               AS order_date,
           f[3] AS customer_id,
           f[4] AS sales_channel,
           CASE WHEN regexp_matches(f[5], '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS total_amount,
           f AS fields
    FROM order_fields
),
silver_orders AS (
    SELECT order_id, order_date, customer_id, sales_channel, total_amount
    FROM (SELECT *, row_number() OVER (
              PARTITION BY order_id
              ORDER BY order_date ASC NULLS LAST, customer_id ASC NULLS LAST,
                       sales_channel ASC NULLS LAST, total_amount ASC NULLS LAST) AS rn
          FROM typed_orders)
    WHERE rn = 1
)
