tp AS (SELECT DISTINCT product_id FROM hb WHERE period = 'all'),
answer AS (
    SELECT m.model, count(*) AS n_products,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM list_seeds s WHERE s.model = m.model AND s.item_id = tp.product_id)) AS n_without,
           100.0::DOUBLE * n_without / nullif(n_products, 0) AS pct_without
    FROM models m CROSS JOIN tp GROUP BY m.model
)
SELECT model, n_products, n_without, pct_without FROM answer
