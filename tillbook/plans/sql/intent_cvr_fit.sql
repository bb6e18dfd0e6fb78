WITH intents AS (
    SELECT store_id, date, coalesce(sessions, 0) AS sessions, traffic_source,
           CASE WHEN traffic_source IN ('organic_search', 'direct', 'email_campaign') THEN 'high'
                WHEN traffic_source IN ('paid_search', 'social_media', 'referral') THEN 'low'
           END AS intent
    FROM web_traffic
), months AS (
    SELECT store_id, month(date) AS month, sum(sessions) AS visits,
           100 * sum(if(intent = 'high', sessions, 0))
               / nullif(sum(sessions) FILTER (intent IS NOT NULL), 0) AS x
    FROM intents GROUP BY ALL
), delivered AS (
    SELECT store_id, month(order_date)::INT AS month, count(*) AS orders
    FROM shop_orders WHERE order_status = 'delivered' AND order_date IS NOT NULL GROUP BY ALL
), points AS (
    SELECT store_id, x, 100 * d.orders / nullif(visits, 0) AS y
    FROM months JOIN delivered d USING (store_id, month)
), fits AS (
    SELECT store_id, count(*)::INT AS n, if(min(y) < max(y), corr(y, x), NULL) AS r,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) < max(x) AS has_line
    FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY store_id
), nodes AS (
    -- Without a correlation, acos(r) has the density sin^(n - 3). Simpson's rule integrates it.
    SELECT *, unnest(range(2001)) AS i, acos(least(abs(r), 1)) AS angle
    FROM fits WHERE has_line AND r IS NOT NULL AND n >= 3
), tails AS (
    SELECT store_id,
           sum(weight * angle * sin(angle * i / 2000) ^ (n - 3))
               / sum(weight * pi() / 2 * sin(pi() / 2 * i / 2000) ^ (n - 3)) AS p
    FROM (SELECT *, if(i IN (0, 2000), 1, 2 + 2 * (i % 2)) AS weight FROM nodes)
    GROUP BY store_id
)
SELECT store_id, coalesce(n, 0) AS n, if(has_line, r, NULL) AS r, p AS p_value,
       if(has_line, slope, NULL) AS slope, if(has_line, intercept, NULL) AS intercept,
       if(p < 0.05, true, false) AS significant
FROM (SELECT DISTINCT store_id FROM web_traffic)
LEFT JOIN fits USING (store_id)
LEFT JOIN tails USING (store_id)
