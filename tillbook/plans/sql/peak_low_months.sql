WITH visits AS (
    SELECT store_id, month(date)::INT AS month, sum(coalesce(sessions, 0))::BIGINT AS sessions
    FROM web_traffic GROUP BY ALL
), delivered AS (
    SELECT store_id, month(order_date)::INT AS month, count(*) AS orders
    FROM shop_orders WHERE order_status = 'delivered' AND order_date IS NOT NULL GROUP BY ALL
), takings AS (
    SELECT store_id, month(date)::INT AS month, sum(coalesce(revenue, 0))::DOUBLE AS revenue
    FROM daily_sales GROUP BY ALL
), extremes AS (
    SELECT *, 'peak' AS kind FROM visits
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sessions DESC, month) = 1
    UNION ALL
    SELECT *, 'low' FROM visits
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sessions, month) = 1
)
SELECT store_id, kind, month, sessions, 100 * d.orders / nullif(sessions, 0) AS cvr, revenue
FROM extremes
LEFT JOIN delivered d USING (store_id, month)
LEFT JOIN takings USING (store_id, month)
