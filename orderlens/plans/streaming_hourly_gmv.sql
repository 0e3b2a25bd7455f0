-- Units and goods value of distinct item rows per hour of their order's earliest purchase time.
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
t AS (SELECT order_id, min(order_purchase_timestamp) AS ts FROM shop_orders GROUP BY 1)
SELECT date_trunc('hour', t.ts) AS window_start, date_trunc('hour', t.ts) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS units, CAST(sum(i.price) AS DECIMAL(22, 2)) AS goods_value
FROM i JOIN t USING (order_id) GROUP BY 1, 2
