WITH d AS (SELECT DISTINCT * FROM interactions),
s AS (
  SELECT q.request_id, d.product_id,
         sum(CASE d.action WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'purchase' THEN 3 ELSE 1 END) AS session_score
  FROM requests q JOIN d ON q.user_id = d.user_id
  WHERE d."timestamp" >= q.as_of - INTERVAL 24 HOURS AND d."timestamp" <= q.as_of
  GROUP BY q.request_id, d.product_id
)
SELECT request_id, product_id, session_score,
       session_score / sum(session_score) OVER (PARTITION BY request_id) AS session_share
FROM s
