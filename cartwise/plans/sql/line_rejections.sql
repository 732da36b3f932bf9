answer AS (
    SELECT reason, count(*) AS n_rows FROM (
        SELECT CASE WHEN l.order_id IS NULL THEN 'null_order'
                    WHEN l.product_id IS NULL THEN 'null_product'
                    WHEN l.product_qty IS NULL OR l.product_qty <= 0 THEN 'bad_qty'
                    WHEN h.order_id IS NULL THEN 'no_header'
                    WHEN h.status <> 'wc-processing' THEN 'status'
                    ELSE 'accepted' END AS reason
        FROM order_product_lookup l LEFT JOIN order_stats h ON l.order_id = h.order_id
    ) GROUP BY reason
)
SELECT * FROM answer
