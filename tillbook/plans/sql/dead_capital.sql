SELECT year, month,
       coalesce(sum(stock_on_hand * cogs) FILTER (overstock_flag = 1), 0)::DOUBLE
           AS overstock_capital,
       coalesce(sum(stock_on_hand * cogs), 0)::DOUBLE AS total_capital,
       100 * overstock_capital / nullif(total_capital, 0) AS overstock_pct
FROM inventory LEFT JOIN products USING (product_id)
GROUP BY year, month
