answer AS (SELECT item_id, recommended_id, rank_item, score FROM serving WHERE model = 'co')
SELECT * FROM answer
