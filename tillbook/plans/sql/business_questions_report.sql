WITH gaps AS (
    SELECT year(order_date) AS year,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), candidates(question, answer, value) AS (
    SELECT 1, NULL::VARCHAR, median(gap)::DOUBLE FROM gaps
    UNION ALL
    SELECT 2, segment, avg((price - cogs)::DOUBLE / nullif(price, 0)::DOUBLE)
    FROM products GROUP BY segment
    UNION ALL
    SELECT 3, return_reason, count(*)
    FROM order_returns JOIN products USING (product_id)
    WHERE category = 'Streetwear' GROUP BY return_reason
    UNION ALL
    SELECT 4, traffic_source, avg(bounce_rate) FILTER (NOT isnan(bounce_rate))
    FROM web_traffic GROUP BY traffic_source
    UNION ALL
    SELECT 5, NULL, 100 * count(promo_id) / nullif(count(*), 0) FROM order_items
    UNION ALL
    SELECT 6, age_group, count(order_id) / count(DISTINCT c.customer_id)
    FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
    GROUP BY age_group
    UNION ALL
    SELECT 7, z.region, coalesce(sum(unit_price::DECIMAL(28, 4) * quantity), 0)::DOUBLE
    FROM order_items JOIN shop_orders USING (order_id) JOIN zip_regions z USING (zip)
    GROUP BY z.region
    UNION ALL
    SELECT 8, payment_method, count(*)
    FROM shop_orders WHERE order_status = 'cancelled' GROUP BY payment_method
    UNION ALL
    SELECT 9, size, nullif(sum(returned), 0) / nullif(sum(1 - returned), 0)
    FROM (SELECT product_id, 0 AS returned FROM order_items
          UNION ALL SELECT product_id, 1 FROM order_returns) JOIN products USING (product_id)
    WHERE size IN ('S', 'M', 'L', 'XL') GROUP BY size
    UNION ALL
    SELECT 10, installments::VARCHAR, avg(payment_value) FROM payments GROUP BY installments
), winners AS (
    SELECT * FROM candidates
    WHERE value IS NOT NULL AND (answer IS NOT NULL OR question IN (1, 5))
    QUALIFY row_number() OVER (
        PARTITION BY question
        ORDER BY round(if(question = 4, value, -value), 12),
                 if(question = 10, try_cast(answer AS INT), 0), answer
    ) = 1
)
SELECT question::INT AS question, answer, value
FROM range(1, 11) AS sheet(question) LEFT JOIN winners USING (question)
