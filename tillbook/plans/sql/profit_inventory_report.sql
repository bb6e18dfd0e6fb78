WITH lines AS (
    SELECT i.*, o.customer_id, o.order_date, p.cogs
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = i.product_id
), supply AS (
    SELECT year, avg(nullif(days_of_supply, 'NaN'::DOUBLE)) AS amount
    FROM inventory GROUP BY year HAVING amount IS NOT NULL
), takings AS (
    SELECT year(date) AS year, coalesce(sum(revenue), 0)::DOUBLE AS amount
    FROM daily_sales WHERE year(date) >= 2016 GROUP BY ALL
), phantoms AS (
    SELECT * FROM inventory WHERE overstock_flag = 1 AND stockout_days > 0
), sums(metric, value) AS (
    SELECT 'gross', coalesce(sum(unit_price::DECIMAL(28, 4) * quantity), 0) FROM lines
    UNION ALL SELECT 'discount', coalesce(sum(discount_amount), 0) FROM lines
    UNION ALL SELECT 'cogs', coalesce(sum(cogs * quantity), 0) FROM lines
)
SELECT metric, value::DOUBLE AS value FROM sums
UNION ALL
SELECT 'profit', sum(if(metric = 'gross', value, -value)) FROM sums
UNION ALL
SELECT 'below_cost_pct', 100 * avg((unit_price < cogs)::INT) FROM lines
UNION ALL
SELECT 'below_cost_discount', coalesce(sum(discount_amount), 0) FROM lines WHERE unit_price < cogs
UNION ALL
SELECT 'phantom_pct', 100 * count(*) / nullif((SELECT count(*) FROM inventory), 0) FROM phantoms
UNION ALL
SELECT 'phantom_avg_stock', avg(stock_on_hand) FROM phantoms
UNION ALL
SELECT 'outdoor_capital', coalesce(sum(stock_on_hand * cogs), 0)
FROM inventory v JOIN products USING (product_id) WHERE year = 2022 AND v.category = 'Outdoor'
UNION ALL
SELECT 'dos_2025', if(count(*) > 1, regr_intercept(amount, year - 2025), NULL) FROM supply
UNION ALL
SELECT 'revenue_2025', if(count(*) > 1, regr_intercept(amount, year - 2025), NULL) FROM takings
