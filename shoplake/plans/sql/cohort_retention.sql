-- Customers of each first-order-month cohort ordering in each later month.
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
      FROM keyed_orders WHERE order_date IS NOT NULL) a
JOIN (SELECT customer_key, CAST(min(date_trunc('month', order_date)) AS DATE) AS cohort_month
      FROM keyed_orders WHERE order_date IS NOT NULL GROUP BY customer_key) c USING (customer_key)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM
        (SELECT customer_key, CAST(min(date_trunc('month', order_date)) AS DATE) AS cohort_month
         FROM keyed_orders WHERE order_date IS NOT NULL GROUP BY customer_key) GROUP BY cohort_month) s
  USING (cohort_month)
GROUP BY c.cohort_month, month_offset, s.cohort_size
