WITH ranked AS (
  SELECT product_id, product_name, category, ingredients, barcode,
         row_number() OVER (PARTITION BY product_id ORDER BY id) AS k
  FROM interactions
), firsts AS (
  SELECT product_id, product_name AS name, category, ingredients,
         split_part(barcode, '.', 1) AS barcode
  FROM ranked WHERE k = 1
), parsed AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
                 THEN TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS pp,
         row_number() OVER (PARTITION BY split_part(barcode, '.', 1) ORDER BY id DESC) AS latest
  FROM products
), med AS (SELECT median(pp) AS m FROM parsed),
lookup AS (
  SELECT split_part(barcode, '.', 1) AS bc, expiration_date, allergens, pp, stock, is_available
  FROM parsed WHERE barcode IS NOT NULL AND latest = 1
)
SELECT f.product_id, f.name, f.category, f.ingredients, f.barcode, l.expiration_date,
       coalesce(l.pp, med.m) AS price_da, coalesce(l.allergens, 'none') AS allergens,
       l.stock, l.is_available
FROM firsts f LEFT JOIN lookup l ON f.barcode = l.bc CROSS JOIN med
