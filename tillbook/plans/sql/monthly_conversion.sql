WITH visits AS (
    SELECT store_id, month(date)::INT AS month, sum(coalesce(sessions, 0))::BIGINT AS sessions
    FROM web_traffic GROUP BY ALL
), delivered AS (
    SELECT store_id, month(order_date)::INT AS month, count(*) AS orders
    FROM shop_orders WHERE order_status = 'delivered' AND order_date IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT store_id, month(order_date)::INT AS month, count(*) AS all_orders
    FROM shop_orders WHERE order_date IS NOT NULL GROUP BY ALL
), takings AS (
    SELECT store_id, month(date)::INT AS month, sum(coalesce(revenue, 0))::DOUBLE AS revenue
    FROM daily_sales GROUP BY ALL
)
SELECT store_id, month, sessions, d.orders, all_orders,
       100 * d.orders / nullif(sessions, 0) AS cvr,
       100 * all_orders / nullif(sessions, 0) AS all_cvr, revenue
FROM visits
FULL JOIN placed USING (store_id, month)
FULL JOIN delivered d USING (store_id, month)
FULL JOIN takings USING (store_id, month)
