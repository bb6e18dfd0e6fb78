WITH snapshots AS (
    SELECT *, if(stock_on_hand > 0 AND stockout_days > 15, true, false) AS locked FROM inventory
)
SELECT product_id, year, month, stock_on_hand, stockout_days, locked,
       count(*) FILTER (locked) OVER (PARTITION BY product_id) AS locked_months
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY year DESC, month DESC) = 1
