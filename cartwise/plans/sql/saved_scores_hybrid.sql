answer AS (
    SELECT 'hybrid' AS model, i AS item_id, j AS recommended_id, t_hybrid::FLOAT AS score,
           t_hybrid_base::FLOAT AS base_score
    FROM scored WHERE c > 0
)
SELECT * FROM answer
