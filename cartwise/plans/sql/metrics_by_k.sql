-- train_filter: dt < TIMESTAMP '2026-02-06 11:22:08'
answer AS (SELECT k, model, n_cases, recall_at_k, hit_rate_at_k, precision_at_k, map_at_k FROM metrics_k WHERE period = 'since')
SELECT * FROM answer
