SELECT order_id, product_id, promo_id, (cogs - unit_price)::DOUBLE AS unit_loss,
       discount_amount::DOUBLE AS discount_amount
FROM order_items JOIN products USING (product_id)
WHERE unit_price < cogs AND discount_amount > 0
