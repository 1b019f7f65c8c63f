SELECT 'interactions' AS source, category, count(*) AS n
FROM (SELECT DISTINCT * FROM interactions) d WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'products' AS source, category_name AS category, count(*) AS n
FROM products WHERE category_name IS NOT NULL GROUP BY category_name
