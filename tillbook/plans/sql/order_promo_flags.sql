WITH counted AS (
    SELECT order_id,
           (SELECT count(*) FROM promotions WHERE order_date BETWEEN start_date AND end_date) AS n,
           EXISTS (SELECT 1 FROM promotions
                   WHERE month(start_date) = month(order_date)
                     AND day(order_date) BETWEEN day(start_date) AND day(end_date)) AS recurring
    FROM shop_orders
)
SELECT order_id, n::INT AS campaigns, (n > 0)::INT AS in_campaign, recurring::INT AS is_p
FROM counted
