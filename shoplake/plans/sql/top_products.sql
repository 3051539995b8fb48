-- The 50 most viewed products with viewers and share of product views.
SELECT CAST(rank AS INTEGER) AS rank, product_id, views, viewers, share FROM (
    SELECT product_id, count(*) AS views, count(DISTINCT customer_id) AS viewers,
           count(*) / sum(count(*)) OVER () AS share,
           row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank
    FROM product_views GROUP BY product_id)
WHERE rank <= 50
