answer AS (SELECT i AS item_id, j AS recommended_id, c AS co_count FROM pc)
SELECT * FROM answer
