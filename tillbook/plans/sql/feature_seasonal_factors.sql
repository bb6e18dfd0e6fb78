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
), factors(store_id, kind, slot, factor) AS (
    SELECT store_id, 'new_year', tet::INT, tf FROM holidays
    UNION ALL SELECT store_id, 'weekday', dow::INT, df FROM weekdays
    UNION ALL SELECT store_id, 'month_day', md::INT, mf FROM month_days
)
SELECT * FROM factors WHERE factor IS NOT NULL
