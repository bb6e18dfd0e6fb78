WITH intents AS (
    SELECT store_id, date, coalesce(sessions, 0) AS sessions, traffic_source,
           CASE WHEN traffic_source IN ('organic_search', 'direct', 'email_campaign') THEN 'high'
                WHEN traffic_source IN ('paid_search', 'social_media', 'referral') THEN 'low'
           END AS intent
    FROM web_traffic
), padded AS (
    SELECT store_id, date, intent, sessions FROM intents WHERE intent IS NOT NULL
    UNION ALL
    SELECT store_id, date, unnest(['high', 'low']), 0 FROM intents WHERE intent IS NOT NULL
), cells AS (
    SELECT store_id, month(date)::INT AS month, intent, sum(sessions)::BIGINT AS sessions
    FROM padded GROUP BY ALL
)
SELECT *, 100 * sessions / nullif(sum(sessions) OVER (PARTITION BY store_id, month), 0) AS share
FROM cells
