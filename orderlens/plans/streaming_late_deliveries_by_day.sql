-- Per delivery day: distinct delivered order ids and those delivered after the estimate.
SELECT CAST(order_delivered_customer_date AS DATE) AS day, CAST(count(DISTINCT order_id) AS BIGINT) AS delivered,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS BIGINT) AS late
FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL GROUP BY 1
