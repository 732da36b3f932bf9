-- train_filter: dt < TIMESTAMP '{fold_start} 00:00:00'
fb AS (
    SELECT DISTINCT order_id, product_id FROM ol
    WHERE dt >= TIMESTAMP '{fold_start} 00:00:00' AND dt < TIMESTAMP '{fold_end} 00:00:00'
),
fsize AS (SELECT order_id, count(*) AS sz FROM fb GROUP BY 1),
fcases AS (
    SELECT l.model, b.order_id, b.product_id AS item_id, (z.sz - 1)::INTEGER AS n_true
    FROM fb b JOIN fsize z ON z.order_id = b.order_id
    JOIN list_seeds l ON l.item_id = b.product_id
    WHERE z.sz >= 2
),
fhits AS (
    SELECT c.model, c.order_id, c.item_id, e.rank_item,
           row_number() OVER (PARTITION BY c.model, c.order_id, c.item_id ORDER BY e.rank_item)::DOUBLE AS hit_no
    FROM fcases c
    JOIN lists e ON e.model = c.model AND e.item_id = c.item_id
    JOIN fb b ON b.order_id = c.order_id AND b.product_id = e.recommended_id
),
fper_case AS (
    SELECT c.model, c.order_id, c.item_id, c.n_true, count(h.rank_item)::INTEGER AS hits,
           COALESCE(sum(h.hit_no / h.rank_item), 0)::DOUBLE AS psum
    FROM fcases c
    LEFT JOIN fhits h ON h.model = c.model AND h.order_id = c.order_id AND h.item_id = c.item_id
    GROUP BY 1, 2, 3, 4
)
SELECT DATE '{fold_start}' AS fold_start, m.model, count(p.item_id) AS n_cases,
       avg(p.hits::DOUBLE / p.n_true) AS recall_at_k,
       avg((p.hits > 0)::INTEGER::DOUBLE) AS hit_rate_at_k,
       avg(p.hits::DOUBLE / 5) AS precision_at_k,
       avg(p.psum / p.n_true) AS map_at_k
FROM models m LEFT JOIN fper_case p ON p.model = m.model
GROUP BY 1, 2
