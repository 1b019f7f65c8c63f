SELECT DISTINCT i.id, i.user_id, i."timestamp", i.product_id, i.action
FROM interactions i
WHERE i.user_id IN (SELECT user_id FROM requests WHERE user_id IS NOT NULL)
