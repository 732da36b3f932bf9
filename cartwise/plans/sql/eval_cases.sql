answer AS (SELECT model, order_id, item_id, n_true FROM cases WHERE period = 'all')
SELECT * FROM answer
