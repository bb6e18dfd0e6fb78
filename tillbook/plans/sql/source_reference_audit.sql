SELECT 'order_items' AS table_name, 'order_id' AS column_name,
       count(*) AS n_rows, count(*) - count(c.order_id) AS null_rows,
       count(c.order_id) - count(p.order_id) AS orphan_rows,
       count(DISTINCT c.order_id) - count(DISTINCT p.order_id) AS orphan_keys
FROM order_items c LEFT JOIN shop_orders p ON p.order_id = c.order_id
UNION ALL
SELECT 'order_returns' AS table_name, 'order_id' AS column_name,
       count(*) AS n_rows, count(*) - count(c.order_id) AS null_rows,
       count(c.order_id) - count(p.order_id) AS orphan_rows,
       count(DISTINCT c.order_id) - count(DISTINCT p.order_id) AS orphan_keys
FROM order_returns c LEFT JOIN shop_orders p ON p.order_id = c.order_id
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name,
       count(*) AS n_rows, count(*) - count(c.product_id) AS null_rows,
       count(c.product_id) - count(p.product_id) AS orphan_rows,
       count(DISTINCT c.product_id) - count(DISTINCT p.product_id) AS orphan_keys
FROM order_items c LEFT JOIN products p ON p.product_id = c.product_id
UNION ALL
SELECT 'order_returns' AS table_name, 'product_id' AS column_name,
       count(*) AS n_rows, count(*) - count(c.product_id) AS null_rows,
       count(c.product_id) - count(p.product_id) AS orphan_rows,
       count(DISTINCT c.product_id) - count(DISTINCT p.product_id) AS orphan_keys
FROM order_returns c LEFT JOIN products p ON p.product_id = c.product_id
UNION ALL
SELECT 'inventory' AS table_name, 'product_id' AS column_name,
       count(*) AS n_rows, count(*) - count(c.product_id) AS null_rows,
       count(c.product_id) - count(p.product_id) AS orphan_rows,
       count(DISTINCT c.product_id) - count(DISTINCT p.product_id) AS orphan_keys
FROM inventory c LEFT JOIN products p ON p.product_id = c.product_id
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name,
       count(*) AS n_rows, count(*) - count(c.customer_id) AS null_rows,
       count(c.customer_id) - count(p.customer_id) AS orphan_rows,
       count(DISTINCT c.customer_id) - count(DISTINCT p.customer_id) AS orphan_keys
FROM shop_orders c LEFT JOIN shop_customers p ON p.customer_id = c.customer_id
UNION ALL
SELECT 'shop_orders' AS table_name, 'zip' AS column_name,
       count(*) AS n_rows, count(*) - count(c.zip) AS null_rows,
       count(c.zip) - count(p.zip) AS orphan_rows,
       count(DISTINCT c.zip) - count(DISTINCT p.zip) AS orphan_keys
FROM shop_orders c LEFT JOIN zip_regions p ON p.zip = c.zip
