answer AS (SELECT * FROM ol WHERE dt >= TIMESTAMP '2026-02-06 11:22:08')
SELECT * FROM answer
