WITH new_years AS (
    SELECT unnest(['2012-01-23', '2013-02-10', '2014-01-31', '2015-02-19', '2016-02-08',
                   '2017-01-28', '2018-02-16', '2019-02-05', '2020-01-25', '2021-02-12',
                   '2022-02-01', '2023-01-22', '2024-02-10'])::DATE AS new_year
), amounts AS (
    SELECT store_id, date, 'revenue' AS measure, revenue AS amount
    FROM daily_sales WHERE revenue IS NOT NULL
    UNION ALL
    SELECT store_id, date, 'cogs', cogs FROM daily_sales WHERE cogs IS NOT NULL
), days AS (
    SELECT store_id, measure,
           date - new_year AS tet, isodow(date) - 1 AS dow, 100 * month(date) + day(date) AS md,
           amount / nullif(avg(amount) OVER (PARTITION BY store_id, measure, year(date)), 0) AS n,
           0.9 ^ (max(year(date)) OVER (PARTITION BY store_id, measure) - year(date)) AS weight
    FROM amounts LEFT JOIN new_years ON year(new_year) = year(date)
), weekday_means AS (
    SELECT store_id, measure, dow, sum(n * weight) / sum(weight) AS mean
    FROM days WHERE n IS NOT NULL GROUP BY ALL
), weekdays AS (
    SELECT store_id, measure, dow,
           mean / nullif(avg(mean) OVER (PARTITION BY store_id, measure), 0) AS w
    FROM weekday_means
), holidays AS (
    SELECT store_id, measure, tet, sum(n / w * weight) / sum(weight) AS t
    FROM days JOIN weekdays USING (store_id, measure, dow)
    WHERE tet BETWEEN -20 AND 20 AND n IS NOT NULL AND w <> 0 GROUP BY ALL
), month_days AS (
    SELECT store_id, measure, md, sum(n / (w * coalesce(t, 1)) * weight) / sum(weight) AS m
    FROM days JOIN weekdays USING (store_id, measure, dow)
    LEFT JOIN holidays USING (store_id, measure, tet)
    WHERE n IS NOT NULL AND w * coalesce(t, 1) <> 0 GROUP BY ALL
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
), series AS (
    SELECT DISTINCT store_id, unnest(['revenue', 'cogs']) AS measure
    FROM daily_sales WHERE year(date) = 2022
), ahead AS (
    SELECT *, date - new_year AS tet, isodow(date) - 1 AS dow, 100 * month(date) + day(date) AS md
    FROM (SELECT *, DATE '2023-01-01' + unnest(range(548))::INT AS date FROM series)
    LEFT JOIN new_years ON year(new_year) = year(date)
), projected AS (
    SELECT store_id, measure, date,
           base_daily * (1.12 * growth) ^ (year(date) - 2022)
               * w * coalesce(t, 1) * coalesce(m, 1) AS amount
    FROM ahead
    LEFT JOIN baselines USING (store_id, measure)
    LEFT JOIN weekdays USING (store_id, measure, dow)
    LEFT JOIN holidays USING (store_id, measure, tet)
    LEFT JOIN month_days USING (store_id, measure, md)
)
SELECT store_id, date, max(amount) FILTER (measure = 'revenue') AS revenue,
       max(amount) FILTER (measure = 'cogs') AS cogs
FROM projected
GROUP BY store_id, date
