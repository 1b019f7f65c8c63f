WITH v AS (
  SELECT id, name, TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS parsed_price
  FROM products
  WHERE regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
), f AS (
  SELECT quantile_cont(parsed_price, 0.75) + 1.5 * (quantile_cont(parsed_price, 0.75) - quantile_cont(parsed_price, 0.25)) AS fence FROM v
), o AS (SELECT v.*, f.fence FROM v, f WHERE parsed_price > fence)
SELECT CAST(row_number() OVER (ORDER BY parsed_price DESC, id) AS INTEGER) AS rank, id, name, parsed_price,
       (SELECT count(*) FROM o) AS n_outliers, fence
FROM o ORDER BY parsed_price DESC, id LIMIT 8
