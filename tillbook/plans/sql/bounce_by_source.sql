WITH sources AS (
    SELECT traffic_source, avg(bounce_rate) FILTER (NOT isnan(bounce_rate)) AS rate
    FROM web_traffic
    WHERE traffic_source IS NOT NULL
    GROUP BY traffic_source
)
SELECT traffic_source, rate AS avg_bounce_rate,
       row_number() OVER (ORDER BY round(rate, 12) NULLS LAST, traffic_source)::INT AS rank
FROM sources
