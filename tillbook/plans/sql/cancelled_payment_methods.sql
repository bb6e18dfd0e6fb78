SELECT payment_method, count(*) AS cancelled_count,
       row_number() OVER (ORDER BY count(*) DESC NULLS LAST, payment_method)::INT AS rank
FROM shop_orders
WHERE order_status = 'cancelled' AND payment_method IS NOT NULL
GROUP BY payment_method
