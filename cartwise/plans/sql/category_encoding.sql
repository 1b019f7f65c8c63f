WITH levels AS (
  SELECT DISTINCT coalesce(category, 'Unknown') AS category
  FROM interactions WHERE "timestamp" IS NOT NULL
)
SELECT category, CAST(row_number() OVER (ORDER BY category COLLATE "C") - 1 AS INTEGER) AS category_enc
FROM levels
