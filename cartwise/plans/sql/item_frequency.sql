answer AS (SELECT product_id, f AS freq, f / n AS support FROM fr CROSS JOIN nn)
SELECT * FROM answer
