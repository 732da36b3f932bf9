answer AS (
    SELECT m.model, count(DISTINCT l.item_id) AS n_seeds, count(l.item_id) AS n_rows
    FROM models m LEFT JOIN lists l ON l.model = m.model GROUP BY m.model
)
SELECT * FROM answer
