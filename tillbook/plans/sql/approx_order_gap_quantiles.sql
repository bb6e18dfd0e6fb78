WITH gaps AS (
    SELECT year(order_date) AS year,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT year::INT AS year, count(*) AS gaps,
       quantile_disc(gap, 0.25)::INT AS p25,
       quantile_disc(gap, 0.5)::INT AS p50,
       quantile_disc(gap, 0.75)::INT AS p75
FROM gaps
WHERE gap IS NOT NULL
GROUP BY year
