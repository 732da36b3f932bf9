answer AS (
    SELECT i AS item_id, j AS recommended_id, r::INTEGER AS rank_item, s AS rank_score
    FROM ranked WHERE model = 'co' AND r <= 5
)
SELECT * FROM answer
