WITH placed AS (
    SELECT customer_id, o.order_id, order_date, year(order_date) AS year,
           coalesce(sum(unit_price::DECIMAL(28, 4) * quantity - discount_amount), 0) AS spend,
           CASE WHEN count(promo_id) > 0 THEN 'promo' WHEN count(i.order_id) > 0 THEN 'organic' END AS cohort
    FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, o.order_id, order_date
), won AS (
    SELECT customer_id, cohort, year AS first_year FROM placed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
), followed AS (
    SELECT *, unnest(range((SELECT max(year) FROM placed) - first_year + 1)) AS age
    FROM won WHERE cohort IS NOT NULL
), ages AS (
    SELECT f.cohort, first_year::INT AS first_year, age::INT AS age,
           count(DISTINCT f.customer_id) AS customers, count(DISTINCT p.customer_id) AS active_customers,
           count(order_id) AS orders, coalesce(sum(spend), 0) AS amount
    FROM followed f LEFT JOIN placed p ON p.customer_id = f.customer_id AND p.year = first_year + age
    GROUP BY ALL
)
SELECT cohort, first_year, age, customers, active_customers, orders, amount::DOUBLE AS spend,
       100 * active_customers / customers AS retention_pct,
       (sum(amount) OVER (PARTITION BY cohort, first_year ORDER BY age))::DOUBLE / customers AS value_per_customer
FROM ages
