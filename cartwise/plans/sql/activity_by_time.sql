WITH d AS (SELECT DISTINCT * FROM interactions),
c AS (
  SELECT 'hour' AS dimension, CAST(hour AS VARCHAR) AS value, count(*) AS n FROM d WHERE hour IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'season', season, count(*) FROM d WHERE season IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'day_part', CASE WHEN hour <= 5 THEN 'night' WHEN hour <= 11 THEN 'morning'
                          WHEN hour <= 17 THEN 'afternoon' ELSE 'evening' END, count(*)
  FROM d WHERE hour IS NOT NULL GROUP BY 2
)
SELECT dimension, value, n, n = max(n) OVER (PARTITION BY dimension) AS is_peak FROM c
