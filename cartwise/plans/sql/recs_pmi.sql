answer AS (
    SELECT item_id, recommended_id, rank_item, rank_score FROM lists WHERE model = 'pmi'
)
SELECT * FROM answer
