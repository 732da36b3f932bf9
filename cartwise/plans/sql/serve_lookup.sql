co_serving AS (SELECT * FROM serving WHERE model = 'co'),
answer AS (
    SELECT c.product_id, s.recommended_id, s.rank_item, s.score, 'list' AS source
    FROM product_meta_lookup c JOIN co_serving s ON s.item_id = c.product_id
    UNION ALL
    SELECT c.product_id, g.recommended_id, g.rank_item, g.score, 'global' AS source
    FROM product_meta_lookup c JOIN co_serving g ON g.item_id = -1
    WHERE c.product_id NOT IN (SELECT item_id FROM co_serving WHERE item_id <> -1)
)
SELECT * FROM answer
