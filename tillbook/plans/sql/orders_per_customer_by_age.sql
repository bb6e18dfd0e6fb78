WITH ages AS (
    SELECT age_group, count(order_id) AS total_orders,
           count(DISTINCT c.customer_id) AS total_customers
    FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
    WHERE age_group IS NOT NULL
    GROUP BY age_group
)
SELECT *, total_orders / total_customers AS avg_orders,
       row_number() OVER (ORDER BY avg_orders DESC NULLS LAST, age_group)::INT AS rank
FROM ages
