WITH timed AS (
  SELECT DISTINCT id, "timestamp" FROM interactions WHERE "timestamp" IS NOT NULL
), ranked AS (
  SELECT id, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n FROM timed
)
SELECT id, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM ranked
