named AS (
    SELECT product_id AS id, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*')) AS words
    FROM product_meta_lookup
),
compared AS (
    SELECT a.id AS item_id, b.id AS recommended_id, len(list_intersect(a.words, b.words)) AS shared,
           shared / (len(a.words) + len(b.words) - shared) AS similarity
    FROM named a JOIN named b ON a.id <> b.id AND list_has_any(a.words, b.words)
)
SELECT item_id, recommended_id,
       row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, recommended_id DESC)::INTEGER AS rank_item, similarity
FROM compared QUALIFY rank_item <= 5
