answer AS (
    SELECT DISTINCT product_id FROM hb
    WHERE period = 'all' AND product_id NOT IN (SELECT item_id FROM list_seeds WHERE model = 'co')
)
SELECT * FROM answer
