answer AS (SELECT model, item_id, rank_score AS best_score FROM lists WHERE rank_item = 1)
SELECT * FROM answer
