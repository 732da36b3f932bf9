answer AS (
    SELECT item_id::INTEGER AS item_id, recommended_id::INTEGER AS recommended_id, rank_item::INTEGER AS rank_item,
           round_even(s::DOUBLE, 6)::FLOAT AS score
    FROM filled WHERE model = 'co'
)
SELECT * FROM answer
