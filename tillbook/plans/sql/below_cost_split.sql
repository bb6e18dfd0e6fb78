SELECT count(*) FILTER (unit_price < cogs) AS below,
       count(*) FILTER (unit_price >= cogs) AS at_or_above,
       count(*) AS total,
       100 * avg((unit_price < cogs)::INT) AS below_pct
FROM order_items
JOIN shop_orders USING (order_id)
LEFT JOIN products USING (product_id)
WHERE order_status = 'delivered'
