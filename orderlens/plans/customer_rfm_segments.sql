-- Recency, frequency and spend per person over effective orders, each scored 1 to 5 by the persons who are worse.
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
  SELECT order_id, sum(price + freight_value) AS spend FROM i GROUP BY 1
), p AS (
  SELECT c.customer_unique_id, max(CAST(o.order_purchase_timestamp AS DATE)) AS last_day, count(*) AS orders,
         coalesce(sum(v.spend), 0) AS spend
  FROM o JOIN c USING (customer_id) LEFT JOIN v USING (order_id)
  WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered') GROUP BY 1
), n AS (SELECT count(*) AS n, max(last_day) AS latest FROM p)
SELECT customer_unique_id, CAST(latest - last_day AS INTEGER) AS recency_days, CAST(orders AS BIGINT) AS orders,
       CAST(spend AS DECIMAL(22, 2)) AS spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n AS INTEGER) AS spend_score
FROM p, n
