answer AS (
    SELECT -1::INTEGER AS item_id, recommended_id::INTEGER AS recommended_id, rank_item::INTEGER AS rank_item,
           round_even(s::DOUBLE, 6)::FLOAT AS score
    FROM global_rows WHERE model = 'co'
)
SELECT * FROM answer
