-- Ten busiest customer cities (upper-cased name with state) by effective
-- orders that have items, with the exact mean order value in cents rounded
-- half away from zero.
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
  SELECT order_id, sum(price + freight_value) AS value FROM i GROUP BY order_id
), per_city AS (
  SELECT upper(c.customer_city) AS city, c.customer_state AS state,
         count(*) AS order_count,
         CAST(sum(v.value) * 100 AS HUGEINT) AS cents,
         count(v.value) AS valued
  FROM o JOIN v USING (order_id) JOIN c USING (customer_id)
  WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered')
  GROUP BY 1, 2
)
SELECT city, state, CAST(order_count AS BIGINT) AS order_count,
       CAST(CASE WHEN valued = 0 THEN NULL
                 ELSE sign(cents) * ((2 * abs(cents) + valued) // (2 * valued)) * 0.01 END
            AS DECIMAL(18, 2)) AS avg_order_value
FROM per_city
ORDER BY order_count DESC, city ASC NULLS LAST, state ASC NULLS LAST
LIMIT 10
