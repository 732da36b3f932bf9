answer AS (SELECT i AS item_id, j AS recommended_id, c AS co_count, c / n AS support FROM pc CROSS JOIN nn)
SELECT * FROM answer
