WITH days AS (
    SELECT date, coalesce(sum(revenue), 0) AS revenue FROM daily_sales GROUP BY date
), levels AS (
    SELECT month(date)::INT AS month, avg(revenue) AS avg_daily_revenue FROM days GROUP BY ALL
), stockouts AS (
    SELECT month, avg(stockout_days) AS avg_stockout_days,
           avg(avg(stockout_days)) OVER () AS threshold
    FROM inventory GROUP BY month
)
SELECT month, avg_stockout_days, threshold,
       if(round(avg_stockout_days - threshold, 12) > 0, true, false) AS is_alert, avg_daily_revenue
FROM stockouts LEFT JOIN levels USING (month)
