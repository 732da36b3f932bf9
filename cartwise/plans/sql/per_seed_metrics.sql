answer AS (
    SELECT model, item_id, count(*) AS n_cases, avg(hits::DOUBLE / n_true) AS recall,
           avg((hits > 0)::INTEGER::DOUBLE) AS hit_rate, avg(psum / n_true) AS ap
    FROM hits_k WHERE period = 'all' AND k = 5 GROUP BY model, item_id
)
SELECT * FROM answer
