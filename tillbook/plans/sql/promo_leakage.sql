WITH lines AS (
    SELECT i.*, o.customer_id, o.order_date, p.cogs
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount,
       coalesce(sum(discount_amount) FILTER (unit_price < cogs), 0)::DOUBLE AS below_cost_discount,
       coalesce(sum(discount_amount) FILTER (unit_price < cogs AND overstock_flag = 1), 0)::DOUBLE
           AS liquidation_discount,
       100 * below_cost_discount / nullif(total_discount, 0) AS below_cost_pct,
       100 * liquidation_discount / nullif(total_discount, 0) AS liquidation_pct
FROM lines l LEFT JOIN inventory v
  ON v.product_id = l.product_id AND v.year = year(order_date) AND v.month = month(order_date)
