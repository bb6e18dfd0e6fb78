SELECT store_id, order_date AS date, count(*) AS lines,
       coalesce(sum(unit_price::DECIMAL(28, 4) * quantity), 0)::DOUBLE AS revenue,
       coalesce(sum(cogs * quantity), 0)::DOUBLE AS cogs
FROM order_items JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY store_id, order_date
