WITH timed AS (
  SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n FROM timed
), train AS (SELECT * FROM ranked WHERE rn <= floor(0.8 * n))
SELECT product_id,
       coalesce(sum(CASE action WHEN 'search' THEN 1 WHEN 'view' THEN 2 WHEN 'click' THEN 2
                                WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END), 0) AS popularity,
       count(*) AS n_interactions
FROM train GROUP BY product_id
