SELECT v.product_id, v.year, v.month,
       v.stock_on_hand - v.units_received + v.units_sold AS opening,
       opening + v.units_received AS available,
       earlier.stock_on_hand AS previous_closing,
       opening - earlier.stock_on_hand AS discrepancy
FROM inventory v LEFT JOIN inventory earlier
  ON earlier.product_id = v.product_id
 AND earlier.year = if(v.month = 1, v.year - 1, v.year)
 AND earlier.month = if(v.month = 1, 12, v.month - 1)
