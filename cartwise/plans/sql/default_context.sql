WITH timed AS (
  SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n FROM timed
), test AS (SELECT * FROM ranked WHERE rn > floor(0.8 * n)),
seasons AS (
  SELECT lower(coalesce(season, 'Unknown')) AS s, count(*) AS c FROM test GROUP BY 1
)
SELECT CAST(trunc(median(coalesce(hour, 0))) AS INTEGER) AS default_hour,
       (SELECT s FROM seasons ORDER BY c DESC, s COLLATE "C" LIMIT 1) AS default_season
FROM test
