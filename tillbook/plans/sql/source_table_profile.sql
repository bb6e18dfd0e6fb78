SELECT 'order_items' AS table_name, count(*) AS n_rows,
       NULL::INT AS min_year, NULL::INT AS max_year
FROM order_items
UNION ALL
SELECT 'web_traffic', count(*), min(year(date))::INT, max(year(date))::INT
FROM web_traffic
UNION ALL
SELECT 'shop_orders', count(*), min(year(order_date))::INT, max(year(order_date))::INT
FROM shop_orders
UNION ALL
SELECT 'order_returns', count(*), min(year(return_date))::INT, max(year(return_date))::INT
FROM order_returns
UNION ALL
SELECT 'daily_sales', count(*), min(year(date))::INT, max(year(date))::INT
FROM daily_sales
UNION ALL
SELECT 'shop_customers', count(*), min(year(signup_date))::INT, max(year(signup_date))::INT
FROM shop_customers
