SELECT product_id, year, month, category, stock_on_hand, stockout_days
FROM inventory
WHERE stock_on_hand > 0 AND stockout_days > 15
