answer AS (SELECT model, item_id, recommended_id, rank_item, score FROM serving)
SELECT * FROM answer
