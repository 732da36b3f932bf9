ol AS (
    SELECT DISTINCT l.order_id, l.product_id, l.product_qty AS prod_qty,
           COALESCE(h.customer_id, l.customer_id) AS customer_id,
           l.date_created AS dt, h.status
    FROM order_product_lookup l
    JOIN order_stats h ON l.order_id = h.order_id
    WHERE l.order_id IS NOT NULL AND l.product_id IS NOT NULL AND l.product_qty > 0
      AND h.status = 'wc-processing'
),
tl AS (SELECT * FROM ol WHERE {train_filter}),
bk AS (SELECT DISTINCT order_id, product_id FROM tl),
nn AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM bk),
fr AS (SELECT product_id, count(*) AS f FROM bk GROUP BY product_id),
fm AS (SELECT max(f)::DOUBLE AS f_max FROM fr),
models AS (SELECT * FROM (VALUES ('co'), ('cos'), ('gc'), ('lift'), ('pmi'), ('hybrid')) t(model)),
pc AS (
    SELECT a.product_id AS i, b.product_id AS j, count(*) AS c
    FROM bk a JOIN bk b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
),
dense AS (
    SELECT x.product_id AS i, y.product_id AS j, COALESCE(pc.c, 0)::DOUBLE AS c,
           x.f::DOUBLE AS fi, y.f::DOUBLE AS fj, nn.n, fm.f_max
    FROM fr x JOIN fr y ON x.product_id <> y.product_id
    LEFT JOIN pc ON pc.i = x.product_id AND pc.j = y.product_id
    CROSS JOIN nn CROSS JOIN fm
),
scored AS (
    SELECT i, j, c, fi, fj, n, f_max,
           c AS s_co,
           c / sqrt(fi + 1e-9) / sqrt(fj + 1e-9) AS s_cos,
           c / pow(fi + 1e-9, 0.95::DOUBLE) / pow(fj + 1e-9, 1::DOUBLE - 0.95::DOUBLE) AS s_gc,
           (c * n) / (fi * fj + 1e-9) AS s_lift,
           CASE WHEN c = 0 THEN 0::DOUBLE
                ELSE ln((c / n + 1e-9) / ((fi / n) * (fj / n) + 1e-9)) END AS s_pmi,
           0.8::DOUBLE * (c / pow(fi + 1e-9, 0.95::DOUBLE) / pow(fj + 1e-9, 1::DOUBLE - 0.95::DOUBLE))
             + (1::DOUBLE - 0.8::DOUBLE) * (fj / f_max) AS s_hybrid,
           c / pow(fi + 1e-9, 0.95::DOUBLE) / pow(fj + 1e-9, 0.95::DOUBLE) AS t_gc,
           greatest(ln((c / n + 1e-9) / ((fi / n) * (fj / n) + 1e-9)), 0::DOUBLE) AS t_pmi,
           0.8::DOUBLE * (c / pow(fi + 1e-9, 0.95::DOUBLE) / pow(fj + 1e-9, 0.95::DOUBLE))
             + (1::DOUBLE - 0.8::DOUBLE) * (fj / (f_max + 1e-9)) AS t_hybrid,
           (1::DOUBLE - 0.8::DOUBLE) * (fj / (f_max + 1e-9)) AS t_hybrid_base
    FROM dense
),
long_scores AS (
    SELECT 'co' AS model, i, j, s_co AS s FROM scored
    UNION ALL SELECT 'cos', i, j, s_cos FROM scored
    UNION ALL SELECT 'gc', i, j, s_gc FROM scored
    UNION ALL SELECT 'lift', i, j, s_lift FROM scored
    UNION ALL SELECT 'pmi', i, j, s_pmi FROM scored
    UNION ALL SELECT 'hybrid', i, j, s_hybrid FROM scored
),
ranked AS (
    SELECT model, i, j, s,
           row_number() OVER (PARTITION BY model, i ORDER BY s DESC, j DESC) AS r,
           max(s) OVER (PARTITION BY model, i) AS best
    FROM long_scores
),
lists AS (
    SELECT model, i AS item_id, j AS recommended_id, r::INTEGER AS rank_item, s AS rank_score
    FROM ranked WHERE r <= 5 AND best > 1e-1
),
stored AS (
    SELECT 'co' AS model, i, j, c, s_co::FLOAT AS s FROM scored
    UNION ALL SELECT 'cos', i, j, c, s_cos::FLOAT FROM scored
    UNION ALL SELECT 'gc', i, j, c, t_gc::FLOAT FROM scored
    UNION ALL SELECT 'lift', i, j, c, s_lift::FLOAT FROM scored
    UNION ALL SELECT 'pmi', i, j, c, t_pmi::FLOAT FROM scored
    UNION ALL SELECT 'hybrid', i, j, c, t_hybrid::FLOAT FROM scored
),
pop AS (
    SELECT m.model, x.product_id, COALESCE(sum(st.s::DOUBLE), 0::DOUBLE) AS popularity
    FROM models m CROSS JOIN fr x
    LEFT JOIN stored st ON st.model = m.model AND st.j = x.product_id
    GROUP BY 1, 2
),
pop_ranked AS (
    SELECT model, product_id, popularity,
           row_number() OVER (PARTITION BY model ORDER BY popularity DESC, product_id DESC) AS pop_rank
    FROM pop
),
kept_all AS (
    SELECT l.model, l.item_id, l.recommended_id, st.s,
           row_number() OVER (PARTITION BY l.model, l.item_id ORDER BY l.rank_item) AS rank_item
    FROM lists l JOIN stored st ON st.model = l.model AND st.i = l.item_id AND st.j = l.recommended_id
    WHERE st.s::DOUBLE > 1e-1
),
kept AS (SELECT * FROM kept_all WHERE rank_item <= 5),
list_seeds AS (SELECT DISTINCT model, item_id FROM lists),
kept_n AS (
    SELECT s.model, s.item_id, count(k.recommended_id) AS n_kept
    FROM list_seeds s LEFT JOIN kept k ON k.model = s.model AND k.item_id = s.item_id
    GROUP BY 1, 2
),
fill_cands AS (
    SELECT s.model, s.item_id, s.n_kept, p.product_id AS recommended_id, p.popularity,
           row_number() OVER (PARTITION BY s.model, s.item_id ORDER BY p.popularity DESC, p.product_id DESC) AS r
    FROM kept_n s JOIN pop p ON p.model = s.model AND p.product_id <> s.item_id
    WHERE s.n_kept < 5
      AND NOT EXISTS (SELECT 1 FROM kept k WHERE k.model = s.model AND k.item_id = s.item_id
                      AND k.recommended_id = p.product_id)
),
filled AS (
    SELECT model, item_id, recommended_id, n_kept + r AS rank_item, popularity AS s
    FROM fill_cands WHERE n_kept + r <= 5
),
global_rows AS (
    SELECT model, -1 AS item_id, product_id AS recommended_id, pop_rank AS rank_item, popularity AS s
    FROM pop_ranked WHERE pop_rank <= 5
),
serving AS (
    SELECT model, item_id::INTEGER AS item_id, recommended_id::INTEGER AS recommended_id,
           rank_item::INTEGER AS rank_item, round_even(s::DOUBLE, 6)::FLOAT AS score
    FROM (
        SELECT model, item_id, recommended_id, rank_item, s FROM kept
        UNION ALL SELECT model, item_id, recommended_id, rank_item, s FROM filled
        UNION ALL SELECT model, item_id, recommended_id, rank_item, s FROM global_rows
    )
),
hb AS (
    SELECT 'all' AS period, order_id, product_id FROM (SELECT DISTINCT order_id, product_id FROM ol)
    UNION ALL
    SELECT 'since', order_id, product_id
    FROM (SELECT DISTINCT order_id, product_id FROM ol WHERE dt >= TIMESTAMP '2026-02-06 11:22:08')
),
hsize AS (SELECT period, order_id, count(*) AS sz FROM hb GROUP BY 1, 2),
cases AS (
    SELECT l.model, b.period, b.order_id, b.product_id AS item_id, (z.sz - 1)::INTEGER AS n_true
    FROM hb b JOIN hsize z ON z.period = b.period AND z.order_id = b.order_id
    JOIN list_seeds l ON l.item_id = b.product_id
    WHERE z.sz >= 2
),
hit_rows AS (
    SELECT c.model, c.period, c.order_id, c.item_id, e.r::INTEGER AS rank_item
    FROM cases c
    JOIN ranked e ON e.model = c.model AND e.i = c.item_id
    JOIN hb b2 ON b2.period = c.period AND b2.order_id = c.order_id AND b2.product_id = e.j
    WHERE e.r <= 10
),
case_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY model, period, order_id, item_id ORDER BY rank_item)::DOUBLE AS hit_no
    FROM hit_rows
),
ks AS (SELECT range::INTEGER AS k FROM range(1, 11)),
hits_k AS (
    SELECT ks.k, c.model, c.period, c.order_id, c.item_id, c.n_true,
           count(h.rank_item)::INTEGER AS hits,
           COALESCE(sum(h.hit_no / h.rank_item), 0)::DOUBLE AS psum
    FROM cases c CROSS JOIN ks
    LEFT JOIN case_ranks h ON h.model = c.model AND h.period = c.period AND h.order_id = c.order_id
         AND h.item_id = c.item_id AND h.rank_item <= ks.k
    GROUP BY 1, 2, 3, 4, 5, 6
),
periods AS (SELECT * FROM (VALUES ('all'), ('since')) t(period)),
metrics_k AS (
    SELECT ks.k, m.model, p.period, count(h.item_id) AS n_cases,
           avg(h.hits::DOUBLE / h.n_true) AS recall_at_k,
           avg((h.hits > 0)::INTEGER::DOUBLE) AS hit_rate_at_k,
           avg(h.hits::DOUBLE / ks.k) AS precision_at_k,
           avg(h.psum / h.n_true) AS map_at_k
    FROM ks CROSS JOIN models m CROSS JOIN periods p
    LEFT JOIN hits_k h ON h.k = ks.k AND h.model = m.model AND h.period = p.period
    GROUP BY 1, 2, 3
),
metrics AS (SELECT * FROM metrics_k WHERE k = 5)
