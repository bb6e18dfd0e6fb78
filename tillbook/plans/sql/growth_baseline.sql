WITH amounts AS (
    SELECT store_id, date, 'revenue' AS measure, revenue AS amount
    FROM daily_sales WHERE revenue IS NOT NULL
    UNION ALL
    SELECT store_id, date, 'cogs', cogs FROM daily_sales WHERE cogs IS NOT NULL
), yearly AS (
    SELECT store_id, measure, year(date)::INT AS year, sum(amount)::DOUBLE AS total,
           avg(amount) AS mean
    FROM amounts GROUP BY ALL
), baselines AS (
    SELECT store_id, measure,
           CASE WHEN arg_min(total, year) > 0 AND arg_max(total, year) > 0
                THEN (arg_max(total, year) / arg_min(total, year)) ^ 0.1 END AS growth,
           max(total) FILTER (year = 2022) / 365 AS base_daily
    FROM yearly GROUP BY store_id, measure
)
SELECT store_id, measure, year, total,
       total / nullif(lag(total) OVER (PARTITION BY store_id, measure ORDER BY year), 0) - 1
           AS pct_change,
       growth, base_daily
FROM yearly JOIN baselines USING (store_id, measure)
