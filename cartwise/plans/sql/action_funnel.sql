WITH d AS (SELECT DISTINCT * FROM interactions)
SELECT action, count(*) AS n, count(*) / (SELECT count(*) FROM d) AS share FROM d GROUP BY action
