-- Distinct order ids seen with each status, over all order rows.
SELECT order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM shop_orders GROUP BY 1
