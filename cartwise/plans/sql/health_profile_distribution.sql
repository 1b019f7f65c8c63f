WITH d AS (SELECT DISTINCT * FROM interactions),
p AS (SELECT coalesce(health_profile, 'No profile') AS p FROM d),
stats AS (SELECT count(*) FILTER (WHERE health_profile IS NULL) / count(*) AS null_rate,
                 count(DISTINCT health_profile) AS n_distinct, count(*) AS n_rows FROM d),
full_counts AS (SELECT p AS value, count(*) AS n FROM p GROUP BY p),
f AS (SELECT 'full' AS kind, CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n,
             n / (SELECT n_rows FROM stats) AS share FROM full_counts),
prim_counts AS (SELECT regexp_replace(split_part(p, ',', 1), '^\s+|\s+$', '', 'g') AS value, count(*) AS n FROM p GROUP BY 1),
pr AS (SELECT value, n, row_number() OVER (ORDER BY n DESC, value) AS rank FROM prim_counts),
top8 AS (SELECT * FROM pr WHERE rank <= 8)
SELECT f.kind, f.rank, f.value, f.n, f.share, s.null_rate, s.n_distinct FROM f, stats s WHERE f.rank <= 12
UNION ALL
SELECT 'primary', CAST(t.rank AS INTEGER), t.value, t.n, t.n / (SELECT sum(n) FROM top8), s.null_rate, s.n_distinct
FROM top8 t, stats s
