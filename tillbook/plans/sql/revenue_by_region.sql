WITH regions AS (
    SELECT z.region, coalesce(sum(unit_price::DECIMAL(28, 4) * quantity), 0)::DOUBLE AS total_revenue
    FROM order_items JOIN shop_orders USING (order_id) JOIN zip_regions z USING (zip)
    WHERE z.region IS NOT NULL
    GROUP BY z.region
)
SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, region)::INT AS rank
FROM regions
