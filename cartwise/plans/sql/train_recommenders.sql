answer AS (SELECT model, item_id, recommended_id, rank_item, rank_score FROM lists)
SELECT * FROM answer
