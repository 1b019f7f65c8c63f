WITH d AS (SELECT DISTINCT * FROM interactions),
b AS (SELECT * FROM (VALUES ('0-3', 0, 3), ('4-7', 3, 7), ('8-30', 7, 30), ('31+', 30, 9999)) t(bucket, lo, hi)),
s AS (SELECT median(CAST(dlc_days AS DOUBLE)) AS median_days,
             count(*) FILTER (WHERE dlc_days <= 3) / count(*) AS urgent_share FROM d)
SELECT b.bucket, (SELECT count(*) FROM d WHERE dlc_days > b.lo AND dlc_days <= b.hi) AS n,
       s.median_days, s.urgent_share
FROM b, s
