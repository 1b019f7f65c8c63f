WITH v AS (
  SELECT TRY_CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS p
  FROM products
  WHERE regexp_matches(regexp_replace(price, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
)
SELECT count(*) AS n, avg(p) AS mean, min(p) AS min, quantile_cont(p, 0.25) AS q1,
       quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3, max(p) AS max
FROM v
