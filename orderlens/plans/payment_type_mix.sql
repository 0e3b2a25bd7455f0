-- Per payment type: rows, distinct orders, value and share of all value.
WITH pay AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_payments)
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) = 1
), g AS (
  SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(payment_value) AS total_value
  FROM pay GROUP BY 1
), tot AS (SELECT CAST(sum(total_value) * 100 AS HUGEINT) AS cents FROM g)
SELECT payment_type, CAST(payments AS BIGINT) AS payments, CAST(orders AS BIGINT) AS orders,
       CAST(total_value AS DECIMAL(22, 2)) AS total_value,
       CAST(sign(CAST(total_value * 100 AS HUGEINT)) * sign(tot.cents)
            * ((20000 * abs(CAST(total_value * 100 AS HUGEINT)) + abs(tot.cents)) // (2 * abs(tot.cents))) * 0.01
            AS DECIMAL(5, 2)) AS value_pct
FROM g, tot
