answer AS (SELECT * FROM ol)
SELECT * FROM answer
