WITH stock AS (
    SELECT v.category, coalesce(sum(stock_on_hand), 0)::BIGINT AS units,
           coalesce(sum(stock_on_hand * cogs), 0)::DOUBLE AS capital,
           capital / nullif(units, 0) AS unit_cost,
           coalesce(sum(units_sold), 0) / count(DISTINCT month) AS monthly_sold
    FROM inventory v LEFT JOIN products USING (product_id)
    WHERE year = 2022 AND v.category IS NOT NULL
    GROUP BY v.category
), scenarios AS (
    SELECT *, unnest(['status_quo', 'markdown_40', 'markdown_50', 'markdown_60']) AS scenario,
           unnest([0, 0.4, 0.5, 0.6]) AS markdown,
           least(monthly_sold * unnest([1, 3, 4, 5]) * 36, units) AS sold
    FROM stock
)
SELECT category, scenario, units, capital, unit_cost, monthly_sold,
       sold * unit_cost * (1 - markdown) AS recovered,
       sold * unit_cost * markdown AS markdown_loss,
       (capital + (units - sold) * unit_cost) / 2 * 0.18 * 3 AS holding_cost,
       recovered - holding_cost AS net_cash
FROM scenarios
