WITH RECURSIVE
timed AS (SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL),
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
season_counts AS (SELECT lower(coalesce(season, 'Unknown')) AS ss, count(*) AS c FROM train GROUP BY 1),
defaults AS (
  SELECT CAST(trunc(median(coalesce(hour, 0))) AS INTEGER) AS dh,
         (SELECT ss FROM season_counts ORDER BY c DESC, ss COLLATE "C" LIMIT 1) AS ds
  FROM train
),
firsts AS (
  SELECT product_id, product_name AS name, category, split_part(barcode, '.', 1) AS bc
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS k FROM interactions) WHERE k = 1
),
latest AS (
  SELECT split_part(barcode, '.', 1) AS bc, expiration_date, stock
  FROM (SELECT *, row_number() OVER (PARTITION BY split_part(barcode, '.', 1) ORDER BY id DESC) AS k
        FROM products WHERE barcode IS NOT NULL) WHERE k = 1
),
cat AS (
  SELECT f.product_id, f.name, f.category, l.stock,
         coalesce(TRY_CAST(try_strptime(trim(l.expiration_date), '%Y-%m-%d') AS DATE),
                  TRY_CAST(try_strptime(trim(l.expiration_date), '%Y-%m-%d %H:%M:%S') AS DATE),
                  TRY_CAST(try_strptime(trim(l.expiration_date), '%m/%d/%Y') AS DATE)) AS expiry
  FROM firsts f LEFT JOIN latest l ON f.bc = l.bc
),
buyers AS (SELECT DISTINCT user_id FROM train WHERE action = 'purchase'),
guests AS (
  SELECT q.request_id, CAST(coalesce(q.n, 10) AS INTEGER) AS n_items,
         coalesce(q.hour, d.dh) AS hh, coalesce(lower(q.season), d.ds) AS ss, CAST(timezone('UTC', q.as_of) AS DATE) AS day
  FROM requests q CROSS JOIN defaults d LEFT JOIN buyers b ON q.user_id = b.user_id
  WHERE (q.n IS NULL OR q.n BETWEEN 1 AND 50)
    AND coalesce(q.force_user_type, CASE WHEN q.user_id IS NULL THEN 1 WHEN b.user_id IS NOT NULL THEN 3 ELSE 2 END) = 1
),
cand AS (
  SELECT g.request_id, g.n_items, c.product_id, c.name, c.category, g.hh, g.ss,
         CASE WHEN c.expiry IS NULL THEN 0.5 WHEN c.expiry - g.day <= 0 THEN 0.0 WHEN c.expiry - g.day <= 3 THEN 1.0
              WHEN c.expiry - g.day <= 7 THEN 0.8 WHEN c.expiry - g.day <= 30 THEN 0.5 ELSE 0.2 END AS d_i
  FROM guests g CROSS JOIN cat c
  WHERE c.stock IS NULL OR c.stock > 0
),
scored AS (
  SELECT c.*, least(greatest(0.45 * coalesce(ha.h_i, 0.5) + 0.30 * coalesce(sa.s_i, 0.5) + 0.25 * c.d_i, 0.0), 1.0) AS score_final
  FROM cand c
  LEFT JOIN ha ON ha.hour = c.hh AND ha.category = c.category
  LEFT JOIN sa ON sa.season = c.ss AND sa.category = c.category
  WHERE c.d_i > 0
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY floor(score_final * 10000 + 0.5 + 1e-7) DESC, product_id) AS ord
  FROM scored
),
walk(request_id, ord, names, cats, picks) AS (
  SELECT request_id, 0, []::VARCHAR[], []::VARCHAR[], []::BIGINT[] FROM guests
  UNION ALL
  SELECT w.request_id, o.ord,
         CASE WHEN NOT list_contains(w.names, o.name)
                   AND len(list_filter(w.cats, lambda x: x = coalesce(o.category, '<null>'))) < 2
              THEN list_append(w.names, o.name) ELSE w.names END,
         CASE WHEN NOT list_contains(w.names, o.name)
                   AND len(list_filter(w.cats, lambda x: x = coalesce(o.category, '<null>'))) < 2
              THEN list_append(w.cats, coalesce(o.category, '<null>')) ELSE w.cats END,
         CASE WHEN NOT list_contains(w.names, o.name)
                   AND len(list_filter(w.cats, lambda x: x = coalesce(o.category, '<null>'))) < 2
              THEN list_append(w.picks, o.product_id) ELSE w.picks END
  FROM walk w JOIN ordered o ON o.request_id = w.request_id AND o.ord = w.ord + 1
  WHERE len(w.picks) < o.n_items
),
final AS (
  SELECT request_id, arg_max(picks, ord) AS picks FROM walk GROUP BY request_id
),
picked AS (
  SELECT request_id, CAST(generate_subscripts(picks, 1) AS INTEGER) AS rank, unnest(picks) AS product_id FROM final
)
SELECT p.request_id, p.rank, p.product_id, s.name, s.category, s.score_final
FROM picked p JOIN scored s ON s.request_id = p.request_id AND s.product_id = p.product_id
