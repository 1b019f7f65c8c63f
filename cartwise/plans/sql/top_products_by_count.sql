WITH c AS (SELECT product_id, count(*) AS n FROM (SELECT DISTINCT * FROM interactions) d GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, product_id) AS INTEGER) AS rank, product_id, n
FROM c ORDER BY n DESC, product_id LIMIT 10
