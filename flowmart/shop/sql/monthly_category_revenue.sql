WITH monthly AS (
    SELECT category,
           CAST(date_trunc('month', make_timestamp(epoch_us(order_date))) AS DATE) AS month,
           count(DISTINCT order_id) AS order_count,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(CAST(order_items.price AS DECIMAL(21, 2)) * quantity), 0) AS DECIMAL(38, 2)) AS revenue
    FROM order_items
    JOIN shop_orders ON shop_orders.id = order_id
    JOIN product_catalog ON product_catalog.id = product_id
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       sum(this.revenue) OVER (PARTITION BY this.category ORDER BY this.month) AS running_revenue,
       this.revenue - previous.revenue AS revenue_change
FROM monthly AS this
LEFT JOIN monthly AS previous ON previous.category = this.category AND previous.month + INTERVAL 1 MONTH = this.month
