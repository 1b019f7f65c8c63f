WITH timed AS (SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n FROM timed),
lab AS (
  SELECT id, user_id, product_id, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split,
         CASE action WHEN 'search' THEN 1 WHEN 'view' THEN 2 WHEN 'click' THEN 2
                     WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END AS s
  FROM ranked
), sums AS (
  SELECT id, split,
         coalesce(sum(s) OVER (PARTITION BY split, user_id, product_id), 0) AS pair_sum,
         coalesce(sum(s) OVER (PARTITION BY split, user_id), 0) AS user_sum
  FROM lab
)
SELECT id, split, CAST(pair_sum AS DOUBLE) / CASE WHEN user_sum = 0 THEN 1 ELSE user_sum END AS score_session
FROM sums
