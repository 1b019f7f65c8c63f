SELECT 'interactions' AS table_name, 'id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count("id") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count("user_id") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'session_id' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("session_id") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'timestamp' AS column_name, 'timestamp' AS data_type, count(*) AS n_rows, count(*) - count("timestamp") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'health_profile' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("health_profile") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count("product_id") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'product_name' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("product_name") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'barcode' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("barcode") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'category' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("category") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'ingredients' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("ingredients") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'season' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("season") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'action' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("action") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'dlc_days' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) - count("dlc_days") AS n_nulls FROM interactions
UNION ALL
SELECT 'interactions' AS table_name, 'hour' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) - count("hour") AS n_nulls FROM interactions
UNION ALL
SELECT 'products' AS table_name, 'id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, count(*) - count("id") AS n_nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("name") AS n_nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'barcode' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("barcode") AS n_nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("price") AS n_nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'expiration_date' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("expiration_date") AS n_nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'allergens' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("allergens") AS n_nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'category_name' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("category_name") AS n_nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'ingredients' AS column_name, 'string' AS data_type, count(*) AS n_rows, count(*) - count("ingredients") AS n_nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'stock' AS column_name, 'int' AS data_type, count(*) AS n_rows, count(*) - count("stock") AS n_nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'is_available' AS column_name, 'boolean' AS data_type, count(*) AS n_rows, count(*) - count("is_available") AS n_nulls FROM products
