bundles AS (
    SELECT x.product_id AS i, a.product_id AS a, b.product_id AS b, count(*) AS n
    FROM bk x
    JOIN bk a ON a.order_id = x.order_id AND a.product_id <> x.product_id
    JOIN bk b ON b.order_id = x.order_id AND b.product_id <> x.product_id AND b.product_id > a.product_id
    GROUP BY 1, 2, 3
)
SELECT item_id, rank_item, companion_a, companion_b, n_orders
FROM (
    SELECT i AS item_id, row_number() OVER (PARTITION BY i ORDER BY n DESC, a DESC, b DESC)::INTEGER AS rank_item,
           a AS companion_a, b AS companion_b, n AS n_orders
    FROM bundles
)
WHERE rank_item <= 5
