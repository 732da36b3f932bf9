answer AS (SELECT product_id, popularity, pop_rank::INTEGER AS pop_rank FROM pop_ranked WHERE model = 'co')
SELECT * FROM answer
