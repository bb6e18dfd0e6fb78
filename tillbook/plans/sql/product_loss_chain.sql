WITH lines AS (
    SELECT i.*, o.customer_id, o.order_date, p.cogs
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT v.product_id, count(DISTINCT (v.year, v.month)) AS phantom_months,
       count(l.order_id) AS lines,
       count(*) FILTER (unit_price < cogs) AS below_cost_lines,
       count(*) FILTER (unit_price < cogs AND discount_amount > 0) AS stacked_lines,
       coalesce(sum((cogs - unit_price) * quantity) FILTER (unit_price < cogs), 0)::DOUBLE
           AS price_loss,
       coalesce(sum(discount_amount) FILTER (unit_price < cogs AND discount_amount > 0), 0)::DOUBLE
           AS stacked_discount
FROM inventory v LEFT JOIN lines l
  ON v.product_id = l.product_id AND v.year = year(order_date) AND v.month = month(order_date)
WHERE overstock_flag = 1 AND stockout_days > 0
GROUP BY v.product_id
