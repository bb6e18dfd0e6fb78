WITH lines AS (
    SELECT i.*, o.customer_id, o.order_date, p.cogs
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = i.product_id
), first_orders AS (
    SELECT order_id FROM shop_orders
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id) = 1
)
SELECT p.promo_id, count(l.order_id) AS lines,
       count(*) FILTER (order_date BETWEEN start_date AND end_date) AS lines_in_period,
       coalesce(sum(discount_amount), 0)::DOUBLE AS discount,
       coalesce(sum(discount_amount) FILTER (unit_price < cogs), 0)::DOUBLE AS below_cost_discount,
       count(DISTINCT customer_id) FILTER (f.order_id IS NOT NULL) AS customers_won
FROM promotions p
LEFT JOIN lines l ON l.promo_id = p.promo_id
LEFT JOIN first_orders f ON f.order_id = l.order_id
GROUP BY p.promo_id
