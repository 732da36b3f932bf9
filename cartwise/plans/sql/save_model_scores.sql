answer AS (SELECT model, i AS item_id, j AS recommended_id, s AS score FROM stored WHERE c > 0)
SELECT * FROM answer
