pairs AS (
    SELECT a.model AS model_a, b.model AS model_b FROM models a JOIN models b ON a.model < b.model
),
per_seed AS (
    SELECT p.model_a, p.model_b, sa.item_id,
           (SELECT count(*) FROM lists x JOIN lists y ON y.recommended_id = x.recommended_id
             WHERE x.model = p.model_a AND y.model = p.model_b AND x.item_id = sa.item_id AND y.item_id = sa.item_id) AS inter,
           (SELECT count(*) FROM lists x WHERE x.model = p.model_a AND x.item_id = sa.item_id) AS na,
           (SELECT count(*) FROM lists y WHERE y.model = p.model_b AND y.item_id = sa.item_id) AS nb,
           (SELECT recommended_id FROM lists x WHERE x.model = p.model_a AND x.item_id = sa.item_id AND rank_item = 1) AS ta,
           (SELECT recommended_id FROM lists y WHERE y.model = p.model_b AND y.item_id = sa.item_id AND rank_item = 1) AS tb
    FROM pairs p
    JOIN list_seeds sa ON sa.model = p.model_a
    JOIN list_seeds sb ON sb.model = p.model_b AND sb.item_id = sa.item_id
),
answer AS (
    SELECT p.model_a, p.model_b, count(s.item_id) AS n_seeds,
           avg(s.inter::DOUBLE / (s.na + s.nb - s.inter)) AS mean_jaccard,
           avg((s.ta = s.tb)::INTEGER::DOUBLE) AS same_top1
    FROM pairs p LEFT JOIN per_seed s ON s.model_a = p.model_a AND s.model_b = p.model_b
    GROUP BY 1, 2
)
SELECT * FROM answer
