SELECT DISTINCT id, user_id, session_id, "timestamp", health_profile, product_id, product_name,
       barcode, category, ingredients, season, action, dlc_days, hour
FROM interactions
WHERE "timestamp" IS NOT NULL
