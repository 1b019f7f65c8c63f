WITH c AS (SELECT user_id, CAST(count(*) AS DOUBLE) AS c FROM (SELECT DISTINCT * FROM interactions) d GROUP BY user_id)
SELECT count(*) AS n_users, min(c) AS min, quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.5) AS median,
       quantile_cont(c, 0.75) AS q3, max(c) AS max, avg(c) AS mean,
       count(*) FILTER (WHERE c < 3) AS n_cold, count(*) FILTER (WHERE c < 3) / count(*) AS cold_share
FROM c
