sizes AS (SELECT order_id, count(*) AS s FROM bk GROUP BY order_id),
answer AS (
    SELECT s::INTEGER AS basket_size, count(*) AS n_orders, (count(*) * s * (s - 1))::BIGINT AS n_pairs
    FROM sizes GROUP BY s
)
SELECT * FROM answer
