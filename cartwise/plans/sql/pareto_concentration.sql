WITH d AS (SELECT DISTINCT * FROM interactions),
t AS (
  SELECT product_id, coalesce(sum(CASE action WHEN 'search' THEN 1 WHEN 'view' THEN 2 WHEN 'click' THEN 2
                                   WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END), 0) AS total
  FROM d GROUP BY product_id
), c AS (
  SELECT sum(total) OVER (ORDER BY total DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(total) OVER () * 100 AS cum_share FROM t
)
SELECT count(*) AS n_products, count(*) FILTER (WHERE cum_share < 80) + 1 AS n_80,
       (count(*) FILTER (WHERE cum_share < 80) + 1) / count(*) AS product_share
FROM c
