SELECT user_id, product_id, count(*) AS n_purchases, max("timestamp") AS last_purchase
FROM (SELECT DISTINCT * FROM interactions) d
WHERE action = 'purchase'
GROUP BY user_id, product_id
