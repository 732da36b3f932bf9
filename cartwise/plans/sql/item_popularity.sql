answer AS (SELECT product_id, f / f_max AS popularity FROM fr CROSS JOIN fm)
SELECT * FROM answer
