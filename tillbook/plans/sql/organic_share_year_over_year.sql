WITH shares AS (
    SELECT store_id, year(date) AS year, month(date)::INT AS month,
           100 * sum(coalesce(sessions, 0)) FILTER (traffic_source = 'organic_search')
               / nullif(sum(sessions) FILTER (traffic_source IS NOT NULL), 0) AS share
    FROM web_traffic
    WHERE traffic_source IS NOT NULL AND year(date) BETWEEN 2019 AND 2022
    GROUP BY ALL
)
SELECT store_id, month,
       max(share) FILTER (year = 2019) AS share_2019,
       max(share) FILTER (year = 2020) AS share_2020,
       max(share) FILTER (year = 2021) AS share_2021,
       max(share) FILTER (year = 2022) AS share_2022
FROM shares
GROUP BY store_id, month
