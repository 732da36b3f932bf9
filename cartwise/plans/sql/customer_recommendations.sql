bought AS (SELECT DISTINCT customer_id, product_id FROM ol WHERE customer_id IS NOT NULL),
customers AS (SELECT DISTINCT customer_id FROM bought),
summed AS (
    SELECT b.customer_id, k.recommended_id, sum(round_even(k.s::DOUBLE, 6)) AS s
    FROM bought b JOIN kept k ON k.model = 'co' AND k.item_id = b.product_id
    GROUP BY 1, 2
),
offers AS (
    SELECT c.customer_id, p.product_id AS recommended_id, s.s, p.popularity,
           row_number() OVER (
               PARTITION BY c.customer_id
               ORDER BY s.s DESC NULLS LAST, CASE WHEN s.s IS NOT NULL THEN p.product_id END DESC, p.pop_rank
           ) AS r
    FROM customers c JOIN pop_ranked p ON p.model = 'co'
    LEFT JOIN summed s ON s.customer_id = c.customer_id AND s.recommended_id = p.product_id
    WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = c.customer_id AND b.product_id = p.product_id)
)
SELECT customer_id, recommended_id, r::INTEGER AS rank_item, COALESCE(s, round_even(popularity, 6)) AS score
FROM offers WHERE r <= 5
