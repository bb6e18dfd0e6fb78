WITH yearly AS (
    SELECT store_id, year(date)::INT AS year, coalesce(sum(revenue), 0)::DOUBLE AS actual
    FROM daily_sales GROUP BY ALL
), fits AS (
    SELECT store_id, regr_slope(actual, year) AS slope, regr_intercept(actual, year) AS intercept,
           if(count(DISTINCT actual) > 1, regr_r2(actual, year), NULL) AS r2
    FROM yearly WHERE year >= 2016 GROUP BY store_id HAVING count(*) > 1
), years AS (
    SELECT store_id, year FROM yearly UNION SELECT store_id, unnest([2023, 2024, 2025]) FROM yearly
)
SELECT store_id, year, actual,
       if(year BETWEEN 2023 AND 2025, intercept + slope * year, NULL) AS projected, slope, r2
FROM years LEFT JOIN yearly USING (store_id, year) LEFT JOIN fits USING (store_id)
