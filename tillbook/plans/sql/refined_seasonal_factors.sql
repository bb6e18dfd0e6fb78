WITH RECURSIVE new_years AS (
    SELECT unnest(['2012-01-23', '2013-02-10', '2014-01-31', '2015-02-19', '2016-02-08',
                   '2017-01-28', '2018-02-16', '2019-02-05', '2020-01-25', '2021-02-12',
                   '2022-02-01', '2023-01-22', '2024-02-10'])::DATE AS new_year
), days AS (
    SELECT store_id,
           date - new_year AS tet, isodow(date) - 1 AS dow, 100 * month(date) + day(date) AS md,
           revenue / nullif(avg(revenue) OVER same_year, 0) AS n
    FROM daily_sales LEFT JOIN new_years ON year(new_year) = year(date)
    WHERE revenue > 0
    WINDOW same_year AS (PARTITION BY store_id, year(date))
), updates AS (
    SELECT 0 AS step, store_id, tet, dow, md, n, 1::DOUBLE AS tf, 1::DOUBLE AS df, 1::DOUBLE AS mf
    FROM days
    UNION ALL
    SELECT step + 1, store_id, tet, dow, md, n,
           if(step % 3 = 0 AND tet BETWEEN -25 AND 20,
              avg(n / (df * mf)) OVER (PARTITION BY store_id, tet), tf),
           if(step % 3 = 1, avg(n / (tf * mf)) OVER (PARTITION BY store_id, dow), df),
           if(step % 3 = 2, avg(n / (tf * df)) OVER (PARTITION BY store_id, md), mf)
    FROM updates WHERE step < 15
), settled AS (
    SELECT * FROM updates WHERE step = 15
)
SELECT store_id, 'new_year' AS kind, tet::INT AS slot, max(tf) AS factor
FROM settled WHERE tet BETWEEN -25 AND 20 GROUP BY ALL
UNION ALL SELECT store_id, 'weekday', dow::INT, max(df) FROM settled GROUP BY ALL
UNION ALL SELECT store_id, 'month_day', md::INT, max(mf) FROM settled GROUP BY ALL
