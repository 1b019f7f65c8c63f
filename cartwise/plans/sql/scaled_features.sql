WITH timed AS (SELECT DISTINCT * FROM interactions WHERE "timestamp" IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY "timestamp", id) AS rn, count(*) OVER () AS n FROM timed),
firsts AS (
  SELECT product_id, split_part(barcode, '.', 1) AS bc
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY id) AS k FROM interactions) WHERE k = 1
),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
                 THEN TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS pp,
         row_number() OVER (PARTITION BY split_part(barcode, '.', 1) ORDER BY id DESC) AS latest
  FROM products
),
med AS (SELECT median(pp) AS m FROM parsed),
price AS (
  SELECT f.product_id, coalesce(p.pp, med.m) AS price
  FROM firsts f LEFT JOIN (SELECT * FROM parsed WHERE barcode IS NOT NULL AND latest = 1) p
    ON f.bc = split_part(p.barcode, '.', 1) CROSS JOIN med
),
rows AS (
  SELECT r.id, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split, pr.price, r.dlc_days,
         CASE action WHEN 'search' THEN 1 WHEN 'view' THEN 2 WHEN 'click' THEN 2
                     WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END AS score
  FROM ranked r LEFT JOIN price pr USING (product_id)
),
st AS (
  SELECT min(price) AS lo, max(price) AS hi, avg(dlc_days) AS dm, stddev_pop(dlc_days) AS dsd,
         avg(score) AS sm, stddev_pop(score) AS ssd
  FROM rows WHERE split = 'train'
)
SELECT id, split,
       (price - lo) / CASE WHEN hi - lo = 0 OR hi - lo IS NULL THEN 1 ELSE hi - lo END AS price_scaled,
       (dlc_days - dm) / CASE WHEN dsd = 0 OR dsd IS NULL THEN 1 ELSE dsd END AS dlc_scaled,
       (score - sm) / CASE WHEN ssd = 0 OR ssd IS NULL THEN 1 ELSE ssd END AS score_scaled
FROM rows, st
