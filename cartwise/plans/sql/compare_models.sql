answer AS (SELECT model, n_cases, recall_at_k, hit_rate_at_k, precision_at_k, map_at_k FROM metrics WHERE period = 'all')
SELECT * FROM answer
