WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
                 THEN TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS pp,
         row_number() OVER (PARTITION BY split_part(barcode, '.', 1) ORDER BY id DESC) AS latest
  FROM products
), med AS (SELECT median(pp) AS m FROM parsed)
SELECT split_part(barcode, '.', 1) AS barcode, id AS product_id, name, category_name,
       coalesce(allergens, 'none') AS allergens, coalesce(pp, med.m) AS price_da,
       coalesce(TRY_CAST(try_strptime(trim(expiration_date), '%Y-%m-%d') AS DATE),
                TRY_CAST(try_strptime(trim(expiration_date), '%Y-%m-%d %H:%M:%S') AS DATE),
                TRY_CAST(try_strptime(trim(expiration_date), '%m/%d/%Y') AS DATE)) AS expiry_date,
       stock, is_available
FROM parsed CROSS JOIN med
WHERE barcode IS NOT NULL AND latest = 1
