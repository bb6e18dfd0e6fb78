SELECT customer_id, count(DISTINCT o.order_id) AS lifetime_orders,
       coalesce(sum(unit_price::DECIMAL(28, 4) * quantity - discount_amount), 0)::DOUBLE AS lifetime_spend
FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
WHERE order_status = 'delivered' AND customer_id IS NOT NULL
GROUP BY customer_id
