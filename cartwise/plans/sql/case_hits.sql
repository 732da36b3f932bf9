answer AS (SELECT model, order_id, item_id, n_true, hits, psum FROM hits_k WHERE period = 'all' AND k = 5)
SELECT * FROM answer
