WITH lines AS (
    SELECT i.*, o.customer_id, o.order_date, p.cogs
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = i.product_id
), sums AS (
    SELECT coalesce(sum(unit_price::DECIMAL(28, 4) * quantity), 0) AS g, coalesce(sum(discount_amount), 0) AS d,
           coalesce(sum(cogs * quantity), 0) AS c
    FROM lines
), bars(step_no, step, bottom, height, running_total) AS (
    SELECT 1, 'gross', 0, g, g FROM sums
    UNION ALL SELECT 2, 'discount', g - d, d, g - d FROM sums
    UNION ALL SELECT 3, 'net_revenue', 0, g - d, g - d FROM sums
    UNION ALL SELECT 4, 'cogs', g - d - c, c, g - d - c FROM sums
    UNION ALL SELECT 5, 'profit', 0, g - d - c, g - d - c FROM sums
)
SELECT step_no, step, bottom::DOUBLE AS bottom, height::DOUBLE AS height,
       running_total::DOUBLE AS running_total
FROM bars
