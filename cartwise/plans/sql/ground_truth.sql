WITH timed AS (
  SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n FROM timed
)
SELECT DISTINCT user_id, product_id FROM ranked
WHERE rn > floor(0.8 * n) AND action IN ('add_to_cart', 'purchase')
