answer AS (
    SELECT count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, count(DISTINCT product_id) AS n_products
    FROM ol
)
SELECT * FROM answer
