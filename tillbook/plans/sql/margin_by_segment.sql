WITH margins AS (
    SELECT segment, (price - cogs)::DOUBLE / nullif(price, 0)::DOUBLE AS margin FROM products
)
SELECT segment, count(margin) AS products, avg(margin) AS avg_gross_margin,
       row_number() OVER (ORDER BY round(avg(margin), 12) DESC NULLS LAST, segment)::INT AS rank
FROM margins
WHERE segment IS NOT NULL
GROUP BY segment
