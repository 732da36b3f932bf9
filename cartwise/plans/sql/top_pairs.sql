top AS (
    SELECT i AS item_a, j AS item_b, c AS co_count FROM pc WHERE i < j
    ORDER BY c DESC, i ASC, j ASC LIMIT 100
),
answer AS (
    SELECT (row_number() OVER (ORDER BY co_count DESC, item_a ASC, item_b ASC))::INTEGER AS pair_rank,
           item_a, item_b, co_count, co_count / n AS support
    FROM top CROSS JOIN nn
)
SELECT * FROM answer
