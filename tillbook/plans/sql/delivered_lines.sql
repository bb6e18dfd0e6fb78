SELECT i.order_id, i.product_id, customer_id, order_date, quantity, promo_id,
       cogs::DOUBLE AS unit_cost,
       (unit_price::DECIMAL(28, 4) * quantity)::DOUBLE AS gross,
       (unit_price::DECIMAL(28, 4) * quantity - discount_amount)::DOUBLE AS net,
       (cogs * quantity)::DOUBLE AS cost,
       (price - cogs)::DOUBLE / nullif(price, 0)::DOUBLE AS list_margin
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
LEFT JOIN products p ON p.product_id = i.product_id
