WITH delivered AS (
    SELECT store_id, month(order_date)::INT AS month, count(*) AS orders
    FROM shop_orders WHERE order_status = 'delivered' AND order_date IS NOT NULL GROUP BY ALL
), returned AS (
    SELECT store_id, month(order_date)::INT AS month, count(DISTINCT return_id) AS n_returns
    FROM order_returns JOIN shop_orders USING (order_id) WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT store_id, month, n_returns, d.orders, 100 * n_returns / d.orders AS return_rate
FROM returned FULL JOIN delivered d USING (store_id, month)
