WITH budgets AS (
    SELECT v.segment, coalesce(sum(units_received * cogs), 0)::DOUBLE AS budget,
           v.segment IN ('Everyday', 'Activewear') AS slow
    FROM inventory v LEFT JOIN products USING (product_id)
    WHERE v.segment IS NOT NULL
    GROUP BY v.segment
)
SELECT segment, budget,
       CASE WHEN 'Balanced' NOT IN (SELECT segment FROM budgets) THEN budget
            WHEN slow THEN budget / 2
            WHEN segment = 'Balanced'
                THEN budget + (SELECT coalesce(sum(budget), 0) / 2 FROM budgets WHERE slow)
            ELSE budget END AS new_budget
FROM budgets
