WITH shares AS (
    SELECT store_id, year(date) AS year, month(date)::INT AS month,
           100 * sum(coalesce(sessions, 0)) FILTER (traffic_source = 'organic_search')
               / nullif(sum(sessions) FILTER (traffic_source IS NOT NULL), 0) AS share
    FROM web_traffic
    WHERE traffic_source IS NOT NULL AND year(date) BETWEEN 2019 AND 2022
    GROUP BY ALL
), yearly AS (
    SELECT store_id, avg(share) FILTER (month BETWEEN 4 AND 6) AS peak,
           avg(share) FILTER (month NOT BETWEEN 4 AND 6) AS off_peak
    FROM shares GROUP BY store_id, year
)
SELECT store_id, avg(peak) AS avg_peak, avg(off_peak) AS avg_off_peak,
       avg(peak) - avg(off_peak) AS gap
FROM yearly
GROUP BY store_id
