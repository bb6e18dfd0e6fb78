WITH new_years AS (
    SELECT unnest(['2012-01-23', '2013-02-10', '2014-01-31', '2015-02-19', '2016-02-08',
                   '2017-01-28', '2018-02-16', '2019-02-05', '2020-01-25', '2021-02-12',
                   '2022-02-01', '2023-01-22', '2024-02-10'])::DATE AS new_year
), folds AS (
    SELECT *, unnest([2020, 2021, 2022]) AS holdout_year FROM daily_sales WHERE revenue IS NOT NULL
), known AS (
    SELECT * FROM folds WHERE year(date) < holdout_year
), days AS (
    SELECT store_id, holdout_year,
           date - new_year AS tet, isodow(date) - 1 AS dow, 100 * month(date) + day(date) AS md,
           revenue / nullif(avg(revenue) OVER same_year, 0) AS n
    FROM known LEFT JOIN new_years ON year(new_year) = year(date)
    WINDOW same_year AS (PARTITION BY store_id, holdout_year, year(date))
), holidays AS (
    SELECT store_id, holdout_year, tet, avg(n) AS tf
    FROM days WHERE tet BETWEEN -25 AND 20 GROUP BY ALL
), weekdays AS (
    SELECT store_id, holdout_year, dow, avg(n / nullif(coalesce(tf, 1), 0)) AS df
    FROM days LEFT JOIN holidays USING (store_id, holdout_year, tet) GROUP BY ALL
), month_days AS (
    SELECT store_id, holdout_year, md, avg(n / nullif(coalesce(tf, 1) * coalesce(df, 1), 0)) AS mf
    FROM days LEFT JOIN holidays USING (store_id, holdout_year, tet)
    LEFT JOIN weekdays USING (store_id, holdout_year, dow) GROUP BY ALL
), levels AS (
    SELECT store_id, holdout_year, avg(revenue) AS level
    FROM known WHERE year(date) = holdout_year - 1 GROUP BY ALL
), held_out AS (
    SELECT *, date - new_year AS tet, isodow(date) - 1 AS dow, 100 * month(date) + day(date) AS md
    FROM folds LEFT JOIN new_years ON year(new_year) = year(date) WHERE year(date) = holdout_year
), errors AS (
    SELECT store_id, holdout_year, revenue,
           revenue - level * 1.12 * coalesce(tf, 1) * coalesce(df, 1) * coalesce(mf, 1) AS miss
    FROM held_out JOIN levels USING (store_id, holdout_year)
    LEFT JOIN holidays USING (store_id, holdout_year, tet)
    LEFT JOIN weekdays USING (store_id, holdout_year, dow)
    LEFT JOIN month_days USING (store_id, holdout_year, md)
)
SELECT store_id, holdout_year, count(*) AS days, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae,
       if(min(revenue) < max(revenue), 1 - avg(miss ^ 2) / var_pop(revenue), NULL) AS r2
FROM errors
GROUP BY store_id, holdout_year
