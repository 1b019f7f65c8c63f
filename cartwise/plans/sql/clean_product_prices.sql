WITH p AS (
  SELECT id, barcode,
         CASE WHEN regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
              THEN TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS parsed_price
  FROM products
), m AS (SELECT median(parsed_price) AS med FROM p)
SELECT id, barcode, parsed_price, coalesce(parsed_price, med) AS price_da, parsed_price IS NULL AS price_imputed
FROM p, m
