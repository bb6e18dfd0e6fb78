WITH plans AS (
    SELECT installments, avg(payment_value) AS payment
    FROM payments
    WHERE installments IS NOT NULL
    GROUP BY installments
)
SELECT installments, payment AS avg_payment_value,
       row_number() OVER (ORDER BY payment DESC NULLS LAST, installments)::INT AS rank
FROM plans
