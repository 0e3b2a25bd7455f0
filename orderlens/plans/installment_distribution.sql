-- Credit card payments per installment count, with exact mean value.
WITH pay AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_payments)
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) = 1
), g AS (
  SELECT payment_installments, count(*) AS payments, sum(payment_value) AS total_value
  FROM pay WHERE payment_type = 'credit_card' GROUP BY 1
)
SELECT payment_installments, CAST(payments AS BIGINT) AS payments, CAST(total_value AS DECIMAL(22, 2)) AS total_value,
       CAST(sign(total_value) * ((2 * abs(CAST(total_value * 100 AS HUGEINT)) + payments) // (2 * payments)) * 0.01
            AS DECIMAL(18, 2)) AS mean_value
FROM g
