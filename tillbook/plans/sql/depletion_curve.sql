WITH scenarios AS (
    SELECT category, coalesce(sum(stock_on_hand), 0) AS units,
           coalesce(sum(units_sold), 0) / count(DISTINCT month) AS monthly_sold,
           unnest(['status_quo', 'markdown_40', 'markdown_50', 'markdown_60']) AS scenario,
           unnest([1, 3, 4, 5]) AS speed
    FROM inventory
    WHERE year = 2022 AND category IS NOT NULL
    GROUP BY category
)
SELECT category, scenario, months_ahead,
       round(greatest(units - monthly_sold * speed * months_ahead, 0), 4) AS remaining
FROM (SELECT *, unnest(range(37))::INT AS months_ahead FROM scenarios)
