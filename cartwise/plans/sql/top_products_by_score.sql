WITH d AS (SELECT DISTINCT * FROM interactions),
t AS (
  SELECT product_id, sum(CASE action WHEN 'search' THEN 1 WHEN 'view' THEN 2 WHEN 'click' THEN 2
                                WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 4 END) AS total_score
  FROM d GROUP BY product_id
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY total_score DESC NULLS LAST, product_id) AS INTEGER) AS rank,
         product_id, total_score FROM t
)
SELECT DISTINCT r.rank, r.product_id, substr(n.product_name, 1, 22) AS short_name, r.total_score
FROM r JOIN (SELECT DISTINCT product_id, product_name FROM d) n USING (product_id)
WHERE r.rank <= 10
