WITH ranked AS (
  SELECT product_id, barcode, row_number() OVER (PARTITION BY product_id ORDER BY id) AS k
  FROM interactions
), firsts AS (SELECT product_id, split_part(barcode, '.', 1) AS bc FROM ranked WHERE k = 1),
latest AS (
  SELECT split_part(barcode, '.', 1) AS bc, expiration_date,
         row_number() OVER (PARTITION BY split_part(barcode, '.', 1) ORDER BY id DESC) AS k
  FROM products WHERE barcode IS NOT NULL
), parsed AS (
  SELECT f.product_id,
         coalesce(TRY_CAST(try_strptime(trim(e.expiration_date), '%Y-%m-%d') AS DATE),
                  TRY_CAST(try_strptime(trim(e.expiration_date), '%Y-%m-%d %H:%M:%S') AS DATE),
                  TRY_CAST(try_strptime(trim(e.expiration_date), '%m/%d/%Y') AS DATE)) AS expiry_date
  FROM firsts f LEFT JOIN (SELECT * FROM latest WHERE k = 1) e ON f.bc = e.bc
)
SELECT product_id, expiry_date, CAST(expiry_date - DATE '2025-05-01' AS INTEGER) AS days_left,
       CASE WHEN expiry_date IS NULL THEN 0.5
            WHEN expiry_date - DATE '2025-05-01' <= 0 THEN 0.0
            WHEN expiry_date - DATE '2025-05-01' <= 3 THEN 1.0
            WHEN expiry_date - DATE '2025-05-01' <= 7 THEN 0.8
            WHEN expiry_date - DATE '2025-05-01' <= 30 THEN 0.5
            ELSE 0.2 END AS d_i
FROM parsed
