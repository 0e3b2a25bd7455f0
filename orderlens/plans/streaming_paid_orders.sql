-- Orders seen among items or payments, each distinct row once, released when paid in full.
WITH i AS (
  SELECT order_id, sum(CASE WHEN price IS NULL OR freight_value IS NULL THEN 0 ELSE price + freight_value END) AS value
  FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1
), p AS (
  SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM (SELECT DISTINCT * FROM shop_order_payments) GROUP BY 1
)
SELECT order_id, CAST(coalesce(value, 0) AS DECIMAL(22, 2)) AS items_value, CAST(coalesce(paid, 0) AS DECIMAL(22, 2)) AS paid_value,
       value IS NOT NULL AND coalesce(paid, 0) >= value AS released
FROM i FULL JOIN p USING (order_id)
