WITH d AS (SELECT DISTINCT * FROM interactions),
f AS (SELECT count(*) AS n_filled FROM (SELECT DISTINCT user_id, product_id FROM d
       WHERE action IN ('search', 'view', 'click', 'add_to_cart', 'purchase')))
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products, f.n_filled,
       1 - f.n_filled / (count(DISTINCT user_id) * count(DISTINCT product_id)) AS sparsity
FROM d, f GROUP BY f.n_filled
