answer AS (
    SELECT product_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders
    FROM ol WHERE product_id NOT IN (SELECT product_id FROM product_meta_lookup WHERE product_id IS NOT NULL)
    GROUP BY product_id
)
SELECT * FROM answer
