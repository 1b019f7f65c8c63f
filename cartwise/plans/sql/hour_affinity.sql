WITH timed AS (
  SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n FROM timed
), train AS (SELECT * FROM ranked WHERE rn <= floor(0.8 * n)),
g AS (
  SELECT CAST(coalesce(hour, 0) AS INTEGER) AS hour, coalesce(category, 'Unknown') AS category,
         avg(CASE action WHEN 'search' THEN 1 WHEN 'view' THEN 2 WHEN 'click' THEN 2
                         WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END) AS mean_score
  FROM train GROUP BY 1, 2
), f AS (SELECT * FROM g WHERE mean_score IS NOT NULL),
b AS (SELECT min(mean_score) AS lo, max(mean_score) AS hi FROM f)
SELECT hour, category, mean_score,
       CASE WHEN hi = lo THEN 0.5 ELSE (mean_score - lo) / (hi - lo) END AS h_i
FROM f, b
