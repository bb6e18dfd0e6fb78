WITH gaps AS (
    SELECT year(order_date) AS year,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT count(gap) AS gaps, median(gap)::DOUBLE AS median_gap_days FROM gaps
