aged AS (
    SELECT order_id, least(1, pow(0.5, date_diff('microsecond', min(dt), TIMESTAMP '2026-06-01') / 86400e6 / 90)) AS weight
    FROM ol GROUP BY order_id
),
bought AS (SELECT DISTINCT order_id, product_id FROM ol),
pairs AS (
    SELECT a.product_id AS item_id, b.product_id AS recommended_id, round_even(sum(weight), 6) AS weight
    FROM bought a JOIN bought b USING (order_id) JOIN aged USING (order_id)
    WHERE a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT item_id, recommended_id,
       row_number() OVER (PARTITION BY item_id ORDER BY weight DESC, recommended_id DESC)::INTEGER AS rank_item, weight
FROM pairs QUALIFY rank_item <= 5
