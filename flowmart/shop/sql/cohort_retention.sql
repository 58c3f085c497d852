WITH dated AS (
    SELECT customer_id, total_amount, CAST(date_trunc('month', make_timestamp(epoch_us(order_date))) AS DATE) AS month
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), members AS (
    SELECT customer_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM dated
    GROUP BY customer_id
)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue
FROM dated JOIN members USING (customer_id)
GROUP BY cohort_month, month, cohort_size
