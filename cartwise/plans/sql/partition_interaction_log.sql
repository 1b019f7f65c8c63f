SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(DISTINCT id) AS n_rows
FROM interactions WHERE "timestamp" IS NOT NULL GROUP BY 1
