-- Customer cities (raw name, states merged) bucketed by effective order count.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), per_city AS (
  SELECT c.customer_city, count(*) AS n
  FROM o JOIN c USING (customer_id)
  WHERE o.order_status IN ('approved', 'invoiced', 'processing', 'shipped', 'delivered')
  GROUP BY 1
), b AS (
  SELECT CASE WHEN n = 1 THEN '1' WHEN n BETWEEN 2 AND 4 THEN '2-4' WHEN n BETWEEN 5 AND 9 THEN '5-9'
              WHEN n BETWEEN 10 AND 49 THEN '10-49' ELSE '50+' END AS bucket,
         count(*) AS city_count, sum(n) AS order_count, min(n) AS smallest
  FROM per_city GROUP BY 1
), t AS (SELECT sum(city_count) AS cities, sum(order_count) AS orders FROM b)
SELECT bucket, CAST(city_count AS BIGINT) AS city_count, CAST(order_count AS BIGINT) AS order_count,
       CAST(((2000 * city_count + cities) // (2 * cities)) * 0.1 AS DECIMAL(4, 1)) AS city_pct,
       CAST(((2000 * order_count + orders) // (2 * orders)) * 0.1 AS DECIMAL(4, 1)) AS order_pct
FROM b, t ORDER BY smallest
