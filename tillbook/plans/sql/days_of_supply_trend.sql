WITH yearly AS (
    SELECT year, avg(days_of_supply) FILTER (NOT isnan(days_of_supply)) AS actual
    FROM (SELECT year, days_of_supply FROM inventory
          UNION ALL SELECT unnest([2023, 2024, 2025]), NULL)
    GROUP BY year
), lined AS (
    SELECT *,
           CASE WHEN count(actual) OVER () > 1
                THEN regr_intercept(actual, year) OVER () + regr_slope(actual, year) OVER () * year
           END AS fitted,
           if(min(actual) OVER () < max(actual) OVER (), regr_r2(actual, year) OVER (), NULL) AS r2
    FROM yearly
), banded AS (
    SELECT *, if(year BETWEEN 2023 AND 2025, fitted, NULL) AS projected,
           1.96 * sqrt(avg((actual - fitted) ^ 2) OVER ()) AS margin
    FROM lined
)
SELECT year, actual, projected, projected - margin AS band_low, projected + margin AS band_high, r2,
       CASE WHEN coalesce(projected, actual) <= 90 THEN 'healthy'
            WHEN coalesce(projected, actual) <= 365 THEN 'watch'
            WHEN coalesce(projected, actual) > 365 THEN 'alert' END AS level
FROM banded
