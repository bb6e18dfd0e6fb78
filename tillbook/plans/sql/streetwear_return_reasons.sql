SELECT return_reason, count(*) AS reason_count,
       row_number() OVER (ORDER BY count(*) DESC NULLS LAST, return_reason)::INT AS rank
FROM order_returns JOIN products USING (product_id)
WHERE category = 'Streetwear' AND return_reason IS NOT NULL
GROUP BY return_reason
