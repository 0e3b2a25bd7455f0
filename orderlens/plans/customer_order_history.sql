-- One row per person: valid orders, first and last purchase, total spend on priced items.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), v AS (
  SELECT order_id, sum(price + freight_value) AS spend FROM i WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1
)
SELECT c.customer_unique_id, CAST(count(*) AS BIGINT) AS orders, min(o.order_purchase_timestamp) AS first_purchase,
       max(o.order_purchase_timestamp) AS last_purchase, CAST(coalesce(sum(v.spend), 0) AS DECIMAL(22, 2)) AS total_spend
FROM o JOIN c USING (customer_id) LEFT JOIN v USING (order_id) GROUP BY 1
