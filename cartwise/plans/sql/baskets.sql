answer AS (SELECT order_id, product_id FROM bk)
SELECT * FROM answer
