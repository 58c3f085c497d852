WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY request_id) AS step
    FROM (SELECT DISTINCT request_id, product_id, delta FROM change_requests WHERE kind = 'adjust_stock')
), levels (product_id, step, outcome, stock) AS (
    SELECT id, CAST(0 AS BIGINT), '', CAST(stock_quantity AS BIGINT) FROM product_catalog
    UNION ALL
    SELECT requests.product_id, requests.step,
           if(stock + delta BETWEEN 0 AND 2147483647, 'applied', 'refused'),
           if(stock + delta BETWEEN 0 AND 2147483647, stock + delta, stock)
    FROM levels JOIN requests ON requests.product_id = levels.product_id AND requests.step = levels.step + 1
)
SELECT request_id, product_id, delta, coalesce(outcome, 'no_product') AS outcome, CAST(stock AS INTEGER) AS stock_after
FROM requests LEFT JOIN levels USING (product_id, step)
