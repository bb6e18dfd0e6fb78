WITH lines AS (
    SELECT i.*, o.customer_id, o.order_date, p.cogs
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = i.product_id
), labelled AS (
    SELECT discount_amount,
           CASE WHEN overstock_flag = 0 THEN 'healthy'
                WHEN overstock_flag = 1 AND unit_price < cogs THEN 'liquidation'
                WHEN overstock_flag = 1 THEN 'overstock' END AS label
    FROM lines l JOIN inventory v
      ON v.product_id = l.product_id AND v.year = year(order_date) AND v.month = month(order_date)
)
SELECT state, place AS position, count(label) AS lines,
       100 * count(*) FILTER (discount_amount > 0) / nullif(count(label), 0) AS promo_usage_pct
FROM (VALUES ('healthy', 1), ('overstock', 2), ('liquidation', 3)) AS states(state, place)
LEFT JOIN labelled ON label = state
GROUP BY state, place
