WITH d AS (SELECT DISTINCT * FROM interactions),
price AS (
  SELECT 'price' AS feature, 20 AS bins, TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS x
  FROM products WHERE regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
),
act AS (SELECT 'user_activity' AS feature, 20 AS bins, CAST(count(*) AS DOUBLE) AS x FROM d GROUP BY user_id),
dlc AS (SELECT 'dlc_days' AS feature, 30 AS bins, CAST(dlc_days AS DOUBLE) AS x FROM d WHERE dlc_days IS NOT NULL),
ing AS (SELECT 'ingredient_count' AS feature, 15 AS bins,
               CAST(len(string_split(coalesce(ingredients, ''), ',')) AS DOUBLE) AS x FROM products),
v AS (SELECT * FROM price UNION ALL SELECT * FROM act UNION ALL SELECT * FROM dlc UNION ALL SELECT * FROM ing),
rng AS (SELECT feature, bins, min(x) AS lo, max(x) AS hi FROM v GROUP BY feature, bins),
grid AS (SELECT feature, bins, lo, hi, CAST(b AS INTEGER) AS bin FROM rng, range(0, 20000) t(b) WHERE b < bins),
counts AS (
  SELECT v.feature, CASE WHEN r.hi = r.lo THEN 0
                         ELSE least(CAST(floor((v.x - r.lo) / ((r.hi - r.lo) / r.bins)) AS INTEGER), r.bins - 1) END AS bin,
         count(*) AS n
  FROM v JOIN rng r USING (feature) GROUP BY 1, 2
)
SELECT g.feature, g.bin, g.lo + g.bin * (g.hi - g.lo) / g.bins AS lower,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / g.bins AS upper, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON c.feature = g.feature AND c.bin = g.bin
