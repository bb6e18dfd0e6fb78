WITH snapshots AS (
    SELECT *, if(overstock_flag = 1 AND stockout_days > 0, true, false) AS ghost FROM inventory
)
SELECT year, category, count(*) FILTER (ghost) AS phantom, count(*) FILTER (NOT ghost) AS normal,
       100 * phantom / count(*) AS phantom_pct,
       avg(units_received) FILTER (ghost) AS avg_received,
       avg(units_sold) FILTER (ghost) AS avg_sold,
       avg(stock_on_hand) FILTER (ghost) AS avg_stock
FROM snapshots
WHERE category IS NOT NULL
GROUP BY year, category
