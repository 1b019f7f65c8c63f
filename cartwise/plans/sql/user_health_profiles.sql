WITH timed AS (
  SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n FROM timed
), train AS (SELECT * FROM ranked WHERE rn <= floor(0.8 * n)),
firsts AS (
  SELECT user_id, health_profile AS raw_profile,
         row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", id) AS k
  FROM train
)
SELECT user_id, raw_profile,
       CASE WHEN raw_profile IS NULL OR raw_profile = 'None' THEN 'Standard'
            ELSE regexp_replace(split_part(regexp_replace(split_part(raw_profile, '.', 1), '^\s+|\s+$', '', 'g'), ',', 1), '^\s+|\s+$', '', 'g')
       END AS primary_profile
FROM firsts WHERE k = 1
