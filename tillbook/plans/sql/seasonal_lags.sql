WITH spine AS (
    SELECT store_id, date FROM daily_sales
    UNION
    SELECT store_id, DATE '2023-01-01' + unnest(range(548))::INT
    FROM (SELECT DISTINCT store_id FROM daily_sales)
), norms AS (
    SELECT store_id, date, revenue / nullif(avg(revenue) OVER same_year, 0) AS revenue,
           cogs / nullif(avg(cogs) OVER same_year, 0) AS cogs
    FROM daily_sales
    WINDOW same_year AS (PARTITION BY store_id, year(date))
), lags AS (
    SELECT s.store_id, s.date,
           coalesce(l364.revenue, 1) AS revenue_lag_364,
           coalesce(l371.revenue, 1) AS revenue_lag_371,
           coalesce(l728.revenue, 1) AS revenue_lag_728,
           coalesce(l364.cogs, 1) AS cogs_lag_364,
           coalesce(l371.cogs, 1) AS cogs_lag_371,
           coalesce(l728.cogs, 1) AS cogs_lag_728
    FROM spine s
    LEFT JOIN norms l364 ON l364.store_id = s.store_id AND l364.date = s.date - 364
    LEFT JOIN norms l371 ON l371.store_id = s.store_id AND l371.date = s.date - 371
    LEFT JOIN norms l728 ON l728.store_id = s.store_id AND l728.date = s.date - 728
)
SELECT * FROM lags
