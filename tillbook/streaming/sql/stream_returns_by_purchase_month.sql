WITH returned AS (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
           count(DISTINCT return_id) AS n_returns,
           count(DISTINCT return_id) FILTER (date_diff('month', order_date, return_date) > 0)
               AS later_returns
    FROM order_returns JOIN shop_orders USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), delivered AS (
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, count(*) AS n
    FROM shop_orders WHERE order_status = 'delivered' GROUP BY ALL
)
SELECT year, month, n_returns, later_returns, coalesce(n, 0) AS orders,
       100 * n_returns / n AS return_rate
FROM returned LEFT JOIN delivered USING (year, month)
