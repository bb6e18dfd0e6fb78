WITH months AS (
    SELECT month(date) AS month, sum(coalesce(sessions, 0)) AS visits,
           100 * sum(coalesce(sessions, 0)) FILTER (traffic_source = 'organic_search')
               / nullif(sum(sessions) FILTER (traffic_source IS NOT NULL), 0) AS x
    FROM web_traffic GROUP BY ALL
), delivered AS (
    SELECT month(order_date)::INT AS month, count(*) AS orders
    FROM shop_orders WHERE order_status = 'delivered' AND order_date IS NOT NULL GROUP BY ALL
), points AS (
    SELECT x, 100 * d.orders / nullif(visits, 0) AS y, visits, d.orders AS sold,
           month BETWEEN 4 AND 6 AS peak
    FROM months FULL JOIN delivered d USING (month)
), season AS (
    SELECT if(count(DISTINCT x) FILTER (y IS NOT NULL) > 1, regr_slope(y, x), NULL) AS slope,
           regr_intercept(y, x) AS intercept, avg(x) FILTER (peak) AS today,
           sum(visits) FILTER (peak) AS visits, sum(sold) FILTER (peak) AS sold
    FROM points
), scenarios AS (
    SELECT *, unnest(['status_quo', 'target_30', 'target_32', 'target_34']) AS scenario,
           unnest([today, 30, 32, 34]) AS share
    FROM season
)
SELECT scenario, share, intercept + slope * share AS est_cvr, est_cvr / 100 * visits AS est_orders,
       slope * (share - today) / 100 * visits AS delta_orders,
       100 * sold / nullif(visits, 0) AS actual_cvr
FROM scenarios
