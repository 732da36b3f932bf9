-- train_filter: dt < TIMESTAMP '2026-02-06 11:22:08'
served AS (SELECT item_id, recommended_id, rank_item FROM serving WHERE model = 'co' AND item_id >= 0),
sb AS (SELECT DISTINCT order_id, product_id FROM ol WHERE dt >= TIMESTAMP '2026-02-06 11:22:08'),
ssize AS (SELECT order_id, count(*) AS sz FROM sb GROUP BY 1),
scases AS (
    SELECT b.order_id, b.product_id AS item_id, (z.sz - 1)::INTEGER AS n_true
    FROM sb b JOIN ssize z ON z.order_id = b.order_id
    WHERE z.sz >= 2 AND b.product_id IN (SELECT item_id FROM served)
),
shits AS (
    SELECT c.order_id, c.item_id, s.rank_item,
           row_number() OVER (PARTITION BY c.order_id, c.item_id ORDER BY s.rank_item)::DOUBLE AS hit_no
    FROM scases c
    JOIN served s ON s.item_id = c.item_id
    JOIN sb b ON b.order_id = c.order_id AND b.product_id = s.recommended_id
    WHERE s.rank_item <= 5
),
per_case AS (
    SELECT c.order_id, c.item_id, c.n_true, count(h.rank_item)::INTEGER AS hits,
           COALESCE(sum(h.hit_no / h.rank_item), 0)::DOUBLE AS psum
    FROM scases c LEFT JOIN shits h ON h.order_id = c.order_id AND h.item_id = c.item_id
    GROUP BY 1, 2, 3
)
SELECT count(item_id) AS n_cases,
       avg(hits::DOUBLE / n_true) AS recall_at_k,
       avg((hits > 0)::INTEGER::DOUBLE) AS hit_rate_at_k,
       avg(hits::DOUBLE / 5) AS precision_at_k,
       avg(psum / n_true) AS map_at_k
FROM per_case
