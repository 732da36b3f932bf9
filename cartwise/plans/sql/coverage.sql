tp AS (SELECT DISTINCT product_id FROM hb WHERE period = 'all'),
answer AS (
    SELECT count(*) AS n_products,
           count(*) FILTER (WHERE product_id NOT IN (SELECT item_id FROM list_seeds WHERE model = 'co')) AS n_without
    FROM tp
)
SELECT n_products, n_without, 100.0::DOUBLE * n_without / nullif(n_products, 0) AS pct_without FROM answer
