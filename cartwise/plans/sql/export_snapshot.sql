SELECT 'interactions' AS table_name, count(*) AS rows_written FROM interactions HAVING count(*) > 0
UNION ALL
SELECT 'products', count(*) FROM products HAVING count(*) > 0
