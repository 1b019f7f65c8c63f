WITH timed AS (SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n_all FROM timed),
train AS (
  SELECT *, CASE action WHEN 'search' THEN 1 WHEN 'view' THEN 2 WHEN 'click' THEN 2
                        WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END AS s
  FROM ranked WHERE rn <= floor(0.8 * n_all)
),
hg AS (SELECT CAST(coalesce(hour, 0) AS INTEGER) AS hour, coalesce(category, 'Unknown') AS category, avg(s) AS ms
       FROM train GROUP BY 1, 2 HAVING avg(s) IS NOT NULL),
ha AS (SELECT hour, category, CASE WHEN max(ms) OVER () = min(ms) OVER () THEN 0.5
                                   ELSE (ms - min(ms) OVER ()) / (max(ms) OVER () - min(ms) OVER ()) END AS h_i FROM hg),
sg AS (SELECT lower(coalesce(season, 'Unknown')) AS season, coalesce(category, 'Unknown') AS category, avg(s) AS ms
       FROM train GROUP BY 1, 2 HAVING avg(s) IS NOT NULL),
sa AS (SELECT season, category, CASE WHEN max(ms) OVER () = min(ms) OVER () THEN 0.5
                                     ELSE (ms - min(ms) OVER ()) / (max(ms) OVER () - min(ms) OVER ()) END AS s_i FROM sg),
firsts AS (
  SELECT product_id, category, split_part(barcode, '.', 1) AS bc
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS k FROM interactions) WHERE k = 1
),
latest AS (
  SELECT split_part(barcode, '.', 1) AS bc, expiration_date
  FROM (SELECT *, row_number() OVER (PARTITION BY split_part(barcode, '.', 1) ORDER BY id DESC) AS k
        FROM products WHERE barcode IS NOT NULL) WHERE k = 1
),
cat AS (
  SELECT f.product_id, f.category,
         coalesce(TRY_CAST(try_strptime(trim(l.expiration_date), '%Y-%m-%d') AS DATE),
                  TRY_CAST(try_strptime(trim(l.expiration_date), '%Y-%m-%d %H:%M:%S') AS DATE),
                  TRY_CAST(try_strptime(trim(l.expiration_date), '%m/%d/%Y') AS DATE)) AS expiry
  FROM firsts f LEFT JOIN latest l ON f.bc = l.bc
),
u AS (
  SELECT product_id, category,
         CASE WHEN expiry IS NULL THEN 0.5 WHEN expiry - DATE '2025-05-01' <= 0 THEN 0.0
              WHEN expiry - DATE '2025-05-01' <= 3 THEN 1.0 WHEN expiry - DATE '2025-05-01' <= 7 THEN 0.8
              WHEN expiry - DATE '2025-05-01' <= 30 THEN 0.5 ELSE 0.2 END AS d_i
  FROM cat
),
grid AS (SELECT CAST(h AS INTEGER) AS hour, s AS season
         FROM range(0, 24) t(h), (VALUES ('winter'), ('spring'), ('summer'), ('autumn')) v(s))
SELECT g.hour, g.season, u.product_id, coalesce(ha.h_i, 0.5) AS h_i, coalesce(sa.s_i, 0.5) AS s_i, u.d_i,
       0.45 * coalesce(ha.h_i, 0.5) + 0.30 * coalesce(sa.s_i, 0.5) + 0.25 * u.d_i AS context
FROM grid g CROSS JOIN u
LEFT JOIN ha ON ha.hour = g.hour AND ha.category = u.category
LEFT JOIN sa ON sa.season = g.season AND sa.category = u.category
