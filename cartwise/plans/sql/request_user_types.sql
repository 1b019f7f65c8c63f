WITH timed AS (
  SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n FROM timed
), train AS (SELECT * FROM ranked WHERE rn <= floor(0.8 * n)),
buyers AS (SELECT DISTINCT user_id FROM train WHERE action = 'purchase'),
firsts AS (
  SELECT user_id, health_profile AS raw_profile,
         row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", id) AS k FROM train
), r AS (
  SELECT q.*, f.raw_profile, b.user_id IS NOT NULL AS buyer
  FROM requests q
  LEFT JOIN (SELECT * FROM firsts WHERE k = 1) f ON q.user_id = f.user_id
  LEFT JOIN buyers b ON q.user_id = b.user_id
  WHERE q.n IS NULL OR q.n BETWEEN 1 AND 50
), p AS (SELECT *, coalesce(health_profile, raw_profile) AS raw FROM r)
SELECT request_id, user_id,
       CAST(coalesce(force_user_type, CASE WHEN user_id IS NULL THEN 1 WHEN buyer THEN 3 ELSE 2 END) AS INTEGER) AS user_type,
       CASE WHEN raw IS NULL OR raw = 'None' THEN 'Standard'
            ELSE regexp_replace(split_part(regexp_replace(split_part(raw, '.', 1), '^\s+|\s+$', '', 'g'), ',', 1), '^\s+|\s+$', '', 'g')
       END AS profile,
       CAST(coalesce(n, 10) AS INTEGER) AS n_items
FROM p
