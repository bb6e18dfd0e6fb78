WITH lines AS (
    SELECT i.*, o.customer_id, o.order_date, p.cogs
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT product_id, count(*) FILTER (unit_price < cogs) AS below,
       count(*) FILTER (unit_price >= cogs) AS at_or_above, count(*) AS total,
       100 * below / nullif(below + at_or_above, 0) AS below_pct
FROM lines
WHERE product_id IS NOT NULL
GROUP BY product_id
