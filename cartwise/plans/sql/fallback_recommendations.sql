WITH d AS (SELECT DISTINCT * FROM interactions),
req AS (
  SELECT request_id, user_id, CAST(coalesce(n, 10) AS INTEGER) AS lim FROM requests
  WHERE user_id IS NOT NULL AND (n IS NULL OR n BETWEEN 1 AND 50)
),
cats AS (
  SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category COLLATE "C") AS cr
  FROM d WHERE category IS NOT NULL GROUP BY user_id, category
),
prods AS (
  SELECT category_name, id, row_number() OVER (PARTITION BY category_name ORDER BY id) AS pr
  FROM products WHERE category_name IS NOT NULL
),
interest AS (
  SELECT r.request_id, r.lim, p.id AS product_id, row_number() OVER (PARTITION BY r.request_id ORDER BY c.cr, p.pr) AS rank
  FROM req r JOIN cats c ON r.user_id = c.user_id AND c.cr <= 3
  JOIN prods p ON p.category_name = c.category AND p.pr <= 3
),
popular AS (SELECT id AS product_id, row_number() OVER (ORDER BY id) AS rank FROM products WHERE is_available)
SELECT request_id, CAST(rank AS INTEGER) AS rank, product_id, 'Based on your interests' AS reason
FROM interest WHERE rank <= lim
UNION ALL
SELECT r.request_id, CAST(p.rank AS INTEGER), p.product_id, 'Popular products'
FROM req r JOIN popular p ON p.rank <= r.lim
WHERE r.user_id NOT IN (SELECT user_id FROM cats)
