WITH new_years AS (
    SELECT unnest(['2012-01-23', '2013-02-10', '2014-01-31', '2015-02-19', '2016-02-08',
                   '2017-01-28', '2018-02-16', '2019-02-05', '2020-01-25', '2021-02-12',
                   '2022-02-01', '2023-01-22', '2024-02-10'])::DATE AS new_year
), dates AS (
    SELECT date FROM daily_sales UNION SELECT DATE '2023-01-01' + unnest(range(548))::INT
)
SELECT date, (isodow(date) - 1)::INT AS dow, (year(date) - 2012)::INT AS yr,
       (date - new_year)::INT AS tet,
       least(day(date) - 1, 32 - day(date))::INT AS d1,
       abs(day(date) - 15)::INT AS d15,
       d1 * isodow(date) / 7 AS payday_dow,
       round(sin(2 * pi() * month(date) / 12), 9) + 0 AS m_s,
       round(cos(2 * pi() * month(date) / 12), 9) + 0 AS m_c,
       round(sin(2 * pi() * (isodow(date) - 1) / 7), 9) + 0 AS dw_s,
       round(cos(2 * pi() * (isodow(date) - 1) / 7), 9) + 0 AS dw_c,
       round(sin(2 * pi() * day(date) / 31), 9) + 0 AS dm_s,
       round(cos(2 * pi() * day(date) / 31), 9) + 0 AS dm_c
FROM dates LEFT JOIN new_years ON year(new_year) = year(date)
