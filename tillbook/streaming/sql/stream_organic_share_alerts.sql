WITH months AS (
    SELECT store_id, year(date)::INT AS year, month(date)::INT AS month,
           coalesce(sum(sessions), 0)::BIGINT AS sessions,
           coalesce(sum(sessions) FILTER (traffic_source = 'organic_search'), 0)::BIGINT
               AS organic_sessions
    FROM web_traffic
    WHERE traffic_source IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * organic_sessions / nullif(sessions, 0) AS organic_share,
       if(organic_share < 30, true, false) AS below_floor
FROM months
