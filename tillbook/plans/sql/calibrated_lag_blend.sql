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
), norms AS (
    SELECT store_id, measure, date AS earlier,
           amount / nullif(avg(amount) OVER (PARTITION BY store_id, measure, year(date)), 0) AS n
    FROM amounts
), ahead AS (
    SELECT store_id, measure, mean, DATE '2023-01-01' + unnest(range(548))::INT AS date
    FROM yearly WHERE year = 2022
), blends AS (
    SELECT store_id, measure, date, avg(coalesce(n, 1)) * mean * 1.12 ^ (year(date) - 2022) AS blend
    FROM (SELECT *, date - unnest([364, 371, 728]) AS earlier FROM ahead)
    LEFT JOIN norms USING (store_id, measure, earlier)
    GROUP BY store_id, measure, date, mean
)
SELECT store_id, measure, date, blend,
       avg(base_daily * (1.12 * growth) ^ (year(date) - 2022)) OVER series AS target,
       blend * target / nullif(avg(blend) OVER series, 0) AS forecast
FROM blends JOIN baselines USING (store_id, measure)
WINDOW series AS (PARTITION BY store_id, measure)
