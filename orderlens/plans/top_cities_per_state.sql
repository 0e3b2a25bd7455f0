-- Three upper-cased cities with most effective orders in each customer state.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), g AS (
  SELECT c.customer_state AS state, upper(c.customer_city) AS city, count(*) AS order_count
  FROM o JOIN c USING (customer_id) WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered') GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY order_count DESC, city ASC NULLS LAST) AS state_rank FROM g
)
SELECT state, city, CAST(order_count AS BIGINT) AS order_count, CAST(state_rank AS BIGINT) AS state_rank
FROM r WHERE state_rank <= 3
