WITH d AS (SELECT DISTINCT * FROM interactions),
hs AS (SELECT CAST(hour AS VARCHAR) AS r, season AS c FROM d WHERE hour IS NOT NULL AND season IS NOT NULL),
sa AS (SELECT season AS r, action AS c FROM d WHERE season IS NOT NULL AND action IS NOT NULL)
SELECT 'hour_season' AS tab, rr.r AS row_value, cc.c AS col_value,
       (SELECT count(*) FROM hs WHERE hs.r = rr.r AND hs.c = cc.c) AS n
FROM (SELECT DISTINCT r FROM hs) rr, (SELECT DISTINCT c FROM hs) cc
UNION ALL
SELECT 'season_action', rr.r, cc.c, (SELECT count(*) FROM sa WHERE sa.r = rr.r AND sa.c = cc.c)
FROM (SELECT DISTINCT r FROM sa) rr, (SELECT DISTINCT c FROM sa) cc
