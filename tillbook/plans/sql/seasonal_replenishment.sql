WITH days AS (
    SELECT date, coalesce(sum(revenue), 0) AS revenue FROM daily_sales GROUP BY date
), levels AS (
    SELECT month(date)::INT AS month, avg(revenue) AS avg_daily_revenue FROM days GROUP BY ALL
), seasons AS (
    SELECT month, avg_daily_revenue / nullif(avg(avg_daily_revenue) OVER (), 0) AS season_index
    FROM levels
), receipts AS (
    SELECT product_id, avg(units_received) AS flat_units, unnest(range(1, 13))::INT AS month
    FROM inventory GROUP BY product_id
)
SELECT product_id, month, season_index, flat_units, flat_units * season_index AS planned_units
FROM receipts JOIN seasons USING (month)
