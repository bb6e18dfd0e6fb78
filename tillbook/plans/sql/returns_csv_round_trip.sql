SELECT nullif(return_id, '') AS return_id, r.order_id, product_id, return_date,
       nullif(return_reason, '') AS return_reason, order_date, nullif(zip, '') AS zip
FROM order_returns r LEFT JOIN shop_orders o ON o.order_id = r.order_id
