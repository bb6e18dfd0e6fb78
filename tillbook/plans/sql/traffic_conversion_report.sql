WITH intents AS (
    SELECT store_id, date, coalesce(sessions, 0) AS sessions, traffic_source,
           CASE WHEN traffic_source IN ('organic_search', 'direct', 'email_campaign') THEN 'high'
                WHEN traffic_source IN ('paid_search', 'social_media', 'referral') THEN 'low'
           END AS intent
    FROM web_traffic
), visits AS (
    SELECT month(date) AS month, sum(sessions)::BIGINT AS visits,
           100 * sum(coalesce(sessions, 0)) FILTER (traffic_source = 'organic_search')
               / nullif(sum(sessions) FILTER (traffic_source IS NOT NULL), 0) AS organic_share,
           100 * sum(if(intent = 'high', sessions, 0))
               / nullif(sum(sessions) FILTER (intent IS NOT NULL), 0) AS high_intent_share
    FROM intents GROUP BY ALL
), delivered AS (
    SELECT month(order_date)::INT AS month, count(*) AS orders
    FROM shop_orders WHERE order_status = 'delivered' AND order_date IS NOT NULL GROUP BY ALL
), takings AS (
    SELECT month(date)::INT AS month, sum(coalesce(revenue, 0))::DOUBLE AS revenue
    FROM daily_sales GROUP BY ALL
), returned AS (
    SELECT month(order_date)::INT AS month, count(DISTINCT return_id) AS n_returns
    FROM order_returns JOIN shop_orders USING (order_id) WHERE order_date IS NOT NULL GROUP BY ALL
), sheet AS (
    SELECT month::INT AS month, v.visits AS sessions, d.orders,
           100 * d.orders / nullif(v.visits, 0) AS cvr, revenue, organic_share, high_intent_share,
           100 * n_returns / d.orders AS return_rate
    FROM range(1, 13) AS calendar(month)
    LEFT JOIN visits v USING (month) LEFT JOIN delivered d USING (month)
    LEFT JOIN takings USING (month) LEFT JOIN returned USING (month)
)
SELECT *, nullif(corr(organic_share, cvr) OVER (), 'NaN') AS organic_r,
       nullif(corr(high_intent_share, cvr) OVER (), 'NaN') AS intent_r,
       nullif(corr(sessions, return_rate) OVER (), 'NaN') AS returns_r
FROM sheet
