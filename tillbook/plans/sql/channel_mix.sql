WITH cells(store_id, period_kind, period, traffic_source, sessions) AS (
    SELECT store_id, 'month', month(date)::INT, traffic_source, sum(coalesce(sessions, 0))::BIGINT
    FROM web_traffic GROUP BY ALL
    UNION ALL
    SELECT store_id, 'year', year(date)::INT, traffic_source, sum(coalesce(sessions, 0))::BIGINT
    FROM web_traffic GROUP BY ALL
)
SELECT *,
       100 * sessions / nullif(sum(sessions) OVER (PARTITION BY store_id, period_kind, period), 0)
           AS share
FROM cells
WHERE traffic_source IS NOT NULL
