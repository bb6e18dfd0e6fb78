WITH new_years AS (
    SELECT unnest(['2012-01-23', '2013-02-10', '2014-01-31', '2015-02-19', '2016-02-08',
                   '2017-01-28', '2018-02-16', '2019-02-05', '2020-01-25', '2021-02-12',
                   '2022-02-01', '2023-01-22', '2024-02-10'])::DATE AS new_year
), ledger AS (
    SELECT category, z.region, order_date AS date,
           coalesce(sum(unit_price::DECIMAL(28, 4) * quantity), 0) AS revenue
    FROM order_items JOIN shop_orders USING (order_id)
    JOIN products USING (product_id) JOIN zip_regions z USING (zip)
    WHERE category IS NOT NULL AND z.region IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT category, region,
           date - new_year AS tet, isodow(date) - 1 AS dow, 100 * month(date) + day(date) AS md,
           revenue / nullif(avg(revenue) OVER same_year, 0) AS n
    FROM ledger LEFT JOIN new_years ON year(new_year) = year(date)
    WINDOW same_year AS (PARTITION BY category, region, year(date))
), holidays AS (
    SELECT category, region, tet, avg(n) AS tf
    FROM days WHERE tet BETWEEN -25 AND 20 GROUP BY ALL
), weekdays AS (
    SELECT category, region, dow, avg(n / nullif(coalesce(tf, 1), 0)) AS df
    FROM days LEFT JOIN holidays USING (category, region, tet) GROUP BY ALL
), month_days AS (
    SELECT category, region, md, avg(n / nullif(coalesce(tf, 1) * coalesce(df, 1), 0)) AS mf
    FROM days LEFT JOIN holidays USING (category, region, tet)
    LEFT JOIN weekdays USING (category, region, dow) GROUP BY ALL
), levels AS (
    SELECT category, region, avg(revenue) AS level,
           DATE '2023-01-01' + unnest(range(548))::INT AS day_ahead
    FROM ledger WHERE year(date) = 2022 GROUP BY category, region
), ahead AS (
    SELECT *, date - new_year AS tet, isodow(date) - 1 AS dow, 100 * month(date) + day(date) AS md
    FROM (SELECT *, day_ahead AS date FROM levels)
    LEFT JOIN new_years ON year(new_year) = year(date)
)
SELECT category, region, date,
       level * 1.12 ^ (year(date) - 2022) * coalesce(tf, 1) * coalesce(df, 1) * coalesce(mf, 1)
           AS forecast
FROM ahead
LEFT JOIN holidays USING (category, region, tet)
LEFT JOIN weekdays USING (category, region, dow)
LEFT JOIN month_days USING (category, region, md)
