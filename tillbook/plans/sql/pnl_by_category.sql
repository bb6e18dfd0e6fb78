WITH sums AS (
    SELECT category,
           coalesce(sum(unit_price::DECIMAL(28, 4) * quantity), 0) AS gross,
           coalesce(sum(discount_amount), 0) AS discount,
           coalesce(sum(cogs::DECIMAL(28, 4) * quantity), 0) AS cost,
           gross - discount AS net,
           net - cost AS profit
    FROM order_items
    JOIN shop_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    WHERE order_status = 'delivered'
    GROUP BY category
)
SELECT category,
       unnest([1, 2, 3, 4, 5]) AS step_no,
       unnest(['gross', 'discount', 'net_revenue', 'cogs', 'profit']) AS step,
       unnest([0, net, 0, profit, 0])::DOUBLE AS bottom,
       unnest([gross, discount, net, cost, profit])::DOUBLE AS height,
       unnest([gross, net, net, profit, profit])::DOUBLE AS running_total
FROM sums
