WITH segments AS (
    SELECT v.segment,
           avg(sell_through_rate) FILTER (year >= 2019 AND NOT isnan(sell_through_rate))
               AS avg_sell_through,
           avg(days_of_supply) FILTER (year >= 2019 AND NOT isnan(days_of_supply)) AS avg_dos,
           coalesce(sum(units_sold * price), 0)::DOUBLE AS gross_revenue
    FROM inventory v LEFT JOIN products USING (product_id)
    WHERE v.segment IS NOT NULL
    GROUP BY v.segment HAVING max(year) >= 2019
), centred AS (
    SELECT *, round(avg_sell_through - avg(avg_sell_through) OVER (), 12) AS speed,
           round(avg_dos - avg(avg_dos) OVER (), 9) AS depth
    FROM segments
)
SELECT * EXCLUDE (speed, depth),
       CASE WHEN speed < 0 AND depth > 0 THEN 'risk'
            WHEN speed > 0 AND depth < 0 THEN 'efficient'
            ELSE 'mixed' END AS quadrant
FROM centred
