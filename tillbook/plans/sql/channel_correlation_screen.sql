WITH cells AS (
    SELECT traffic_source, month(date) AS month, sum(coalesce(sessions, 0)) AS own
    FROM web_traffic WHERE traffic_source IS NOT NULL GROUP BY ALL
), visits AS (
    SELECT month(date)::INT AS month, sum(coalesce(sessions, 0))::BIGINT AS sessions
    FROM web_traffic GROUP BY ALL
), delivered AS (
    SELECT month(order_date)::INT AS month, count(*) AS orders
    FROM shop_orders WHERE order_status = 'delivered' AND order_date IS NOT NULL GROUP BY ALL
), points AS (
    SELECT traffic_source, 100 * own / nullif(sum(own) OVER (PARTITION BY month), 0) AS x,
           100 * d.orders / nullif(sessions, 0) AS y
    FROM cells JOIN visits USING (month) JOIN delivered d USING (month)
), fits AS (
    SELECT traffic_source, count(*)::INT AS n, if(min(y) < max(y), corr(y, x), NULL) AS r,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) < max(x) AS has_line
    FROM points WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY traffic_source
), nodes AS (
    -- Without a correlation, acos(r) has the density sin^(n - 3). Simpson's rule integrates it.
    SELECT *, unnest(range(2001)) AS i, acos(least(abs(r), 1)) AS angle
    FROM fits WHERE has_line AND r IS NOT NULL AND n >= 3
), tails AS (
    SELECT traffic_source,
           sum(weight * angle * sin(angle * i / 2000) ^ (n - 3))
               / sum(weight * pi() / 2 * sin(pi() / 2 * i / 2000) ^ (n - 3)) AS p
    FROM (SELECT *, if(i IN (0, 2000), 1, 2 + 2 * (i % 2)) AS weight FROM nodes)
    GROUP BY traffic_source
)
SELECT traffic_source, coalesce(n, 0) AS n, if(p IS NOT NULL, round(r, 4), NULL) AS r,
       round(p, 4) AS p_value, if(p < 0.05, true, false) AS significant,
       row_number() OVER (ORDER BY round(p, 4) NULLS LAST, traffic_source)::INT AS rank
FROM (SELECT DISTINCT traffic_source FROM cells)
LEFT JOIN fits USING (traffic_source)
LEFT JOIN tails USING (traffic_source)
