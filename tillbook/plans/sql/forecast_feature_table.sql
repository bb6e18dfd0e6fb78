WITH new_years AS (
    SELECT unnest(['2012-01-23', '2013-02-10', '2014-01-31', '2015-02-19', '2016-02-08',
                   '2017-01-28', '2018-02-16', '2019-02-05', '2020-01-25', '2021-02-12',
                   '2022-02-01', '2023-01-22', '2024-02-10'])::DATE AS new_year
), days AS (
    SELECT store_id,
           date - new_year AS tet, isodow(date) - 1 AS dow, 100 * month(date) + day(date) AS md,
           revenue / nullif(avg(revenue) OVER same_year, 0) AS n
    FROM daily_sales LEFT JOIN new_years ON year(new_year) = year(date)
    WINDOW same_year AS (PARTITION BY store_id, year(date))
), holidays AS (
    SELECT store_id, tet, avg(n) AS tf
    FROM days WHERE tet BETWEEN -25 AND 20 GROUP BY ALL
), weekdays AS (
    SELECT store_id, dow, avg(n / nullif(coalesce(tf, 1), 0)) AS df
    FROM days LEFT JOIN holidays USING (store_id, tet) GROUP BY ALL
), month_days AS (
    SELECT store_id, md, avg(n / nullif(coalesce(tf, 1) * coalesce(df, 1), 0)) AS mf
    FROM days LEFT JOIN holidays USING (store_id, tet)
    LEFT JOIN weekdays USING (store_id, dow) GROUP BY ALL
), spine AS (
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
), slotted AS (
    SELECT *, date - new_year AS tet, isodow(date) - 1 AS dow, 100 * month(date) + day(date) AS md
    FROM lags LEFT JOIN new_years ON year(new_year) = year(date)
), features AS (
    SELECT store_id, date, tet::INT AS tet, (year(date) - 2012)::INT AS yr,
           EXISTS (SELECT 1 FROM promotions
                   WHERE month(start_date) = month(date)
                     AND day(date) BETWEEN day(start_date) AND day(end_date))::INT AS is_p,
           coalesce(tf, 1) AS tf, coalesce(df, 1) AS df, coalesce(mf, 1) AS mf,
           least(day(date) - 1, 32 - day(date))::INT AS d1,
           abs(day(date) - 15)::INT AS d15,
           d1 * isodow(date) / 7 AS payday_dow,
           round(sin(2 * pi() * month(date) / 12), 9) + 0 AS m_s,
           round(cos(2 * pi() * month(date) / 12), 9) + 0 AS m_c,
           round(sin(2 * pi() * (isodow(date) - 1) / 7), 9) + 0 AS dw_s,
           round(cos(2 * pi() * (isodow(date) - 1) / 7), 9) + 0 AS dw_c,
           round(sin(2 * pi() * day(date) / 31), 9) + 0 AS dm_s,
           round(cos(2 * pi() * day(date) / 31), 9) + 0 AS dm_c,
           revenue_lag_364, revenue_lag_371, revenue_lag_728,
           cogs_lag_364, cogs_lag_371, cogs_lag_728
    FROM slotted
    LEFT JOIN holidays USING (store_id, tet)
    LEFT JOIN weekdays USING (store_id, dow)
    LEFT JOIN month_days USING (store_id, md)
)
SELECT * FROM features
