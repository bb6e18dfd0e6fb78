SELECT count(*) AS total_rows, count(promo_id) AS promoted_rows,
       100 * count(promo_id) / nullif(count(*), 0) AS pct
FROM order_items
