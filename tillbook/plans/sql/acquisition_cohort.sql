SELECT customer_id, order_id, order_date,
       (SELECT CASE WHEN count(promo_id) > 0 THEN 'promo' WHEN count(*) > 0 THEN 'organic' END
        FROM order_items i WHERE i.order_id = o.order_id) AS cohort
FROM shop_orders o
WHERE order_status = 'delivered' AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id) = 1
