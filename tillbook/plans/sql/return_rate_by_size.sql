WITH ordered AS (
    SELECT size, count(*) AS ordered_rows
    FROM order_items JOIN products USING (product_id) GROUP BY size
), returned AS (
    SELECT size, count(*) AS returned_rows
    FROM order_returns JOIN products USING (product_id) GROUP BY size
)
SELECT size, ordered_rows, returned_rows, returned_rows / ordered_rows AS return_rate,
       row_number() OVER (ORDER BY return_rate DESC NULLS LAST, size)::INT AS rank
FROM ordered LEFT JOIN returned USING (size)
WHERE size IN ('S', 'M', 'L', 'XL')
