WITH shares AS (
    SELECT store_id, year(date)::INT AS year,
           100 * sum(coalesce(sessions, 0)) FILTER (traffic_source = 'organic_search')
               / nullif(sum(sessions) FILTER (traffic_source IS NOT NULL), 0) AS share
    FROM web_traffic
    WHERE traffic_source IS NOT NULL AND year(date) >= 2013
    GROUP BY ALL
), fits AS (
    SELECT store_id, if(count(share) > 1, regr_slope(share, year), NULL) AS slope,
           regr_intercept(share, year) AS intercept
    FROM shares GROUP BY store_id
)
SELECT store_id, year, share, intercept + slope * year AS fitted, slope
FROM (SELECT *, unnest(range(2013, 2025))::INT AS year FROM fits)
LEFT JOIN shares USING (store_id, year)
