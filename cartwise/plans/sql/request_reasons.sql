WITH d AS (SELECT DISTINCT * FROM interactions),
k AS (SELECT user_id, count(DISTINCT product_id) AS k FROM d WHERE action = 'purchase' GROUP BY user_id),
r AS (
  SELECT q.request_id, coalesce(q.health_profile, s.health_profile) AS profile, k.k,
         CASE WHEN month(timezone('UTC', q.as_of)) IN (12, 1, 2) THEN 'winter' WHEN month(timezone('UTC', q.as_of)) IN (3, 4, 5) THEN 'spring'
              WHEN month(timezone('UTC', q.as_of)) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
  FROM requests q LEFT JOIN shoppers s ON q.user_id = s.id LEFT JOIN k ON q.user_id = k.user_id
  WHERE q.user_id IS NOT NULL
)
SELECT request_id,
       'Recommended for ' || season
       || CASE WHEN profile <> '' AND lower(profile) <> 'standard' THEN ' and adapted to your ' || profile || ' diet' ELSE '' END
       || CASE WHEN k > 0 THEN ' and based on your ' || CAST(k AS VARCHAR) || ' past purchase(s)' ELSE '' END AS reason
FROM r
