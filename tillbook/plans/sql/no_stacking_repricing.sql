WITH lines AS (
    SELECT i.*, o.customer_id, o.order_date, p.cogs
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT order_id, product_id, promo_id, discount_amount::DOUBLE AS discount_amount,
       if(unit_price < cogs, false, true) AS promo_allowed,
       if(unit_price < cogs, 0, discount_amount)::DOUBLE AS allowed_discount,
       if(unit_price < cogs, coalesce(discount_amount, 0), 0)::DOUBLE AS saved
FROM lines
