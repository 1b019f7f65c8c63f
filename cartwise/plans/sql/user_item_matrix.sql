SELECT user_id, product_id, count(*) AS n
FROM (SELECT DISTINCT * FROM interactions) d
WHERE action IN ('search', 'view', 'click', 'add_to_cart', 'purchase')
GROUP BY user_id, product_id
