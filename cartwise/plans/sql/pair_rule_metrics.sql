answer AS (
    SELECT pc.i AS item_id, pc.j AS recommended_id, pc.c / nn.n AS support,
           pc.c / x.f::DOUBLE AS confidence, pc.c * nn.n / (x.f::DOUBLE * y.f::DOUBLE) AS lift
    FROM pc JOIN fr x ON x.product_id = pc.i JOIN fr y ON y.product_id = pc.j CROSS JOIN nn
)
SELECT * FROM answer
