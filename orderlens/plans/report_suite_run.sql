-- Rows of each of the six core reports.
SELECT report_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'top_cities_by_orders' AS report_name, (SELECT count(*) FROM (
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
  )) AS row_count
  UNION ALL
  SELECT 'late_delivery_rate_by_state' AS report_name, (SELECT count(*) FROM (
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), g AS (
  SELECT c.customer_state AS state, count(*) AS delivered_orders,
         count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders
  FROM o JOIN c USING (customer_id)
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  GROUP BY 1
)
SELECT state, CAST(delivered_orders AS BIGINT) AS delivered_orders, CAST(late_orders AS BIGINT) AS late_orders,
       CAST(((2000 * late_orders + delivered_orders) // (2 * delivered_orders)) * 0.1 AS DECIMAL(4, 1)) AS late_pct
FROM g WHERE delivered_orders > 100
ORDER BY late_pct DESC, state
  )) AS row_count
  UNION ALL
  SELECT 'top_products_per_category' AS report_name, (SELECT count(*) FROM (
WITH i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_products)
  WHERE product_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY product_id) = 1
), u AS (
  SELECT p.product_category_name AS category, i.product_id, count(*) AS units_sold
  FROM i JOIN p USING (product_id) GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY units_sold DESC, product_id) AS category_rank FROM u
)
SELECT category, product_id, CAST(units_sold AS BIGINT) AS units_sold, CAST(category_rank AS BIGINT) AS category_rank
FROM r WHERE category_rank <= 3
ORDER BY category NULLS LAST, category_rank
  )) AS row_count
  UNION ALL
  SELECT 'multi_seller_city_orders' AS report_name, (SELECT count(*) FROM (
WITH i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), s AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_sellers)
  WHERE seller_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
), per_order AS (
  SELECT i.order_id, count(DISTINCT s.seller_city) AS cities
  FROM i JOIN s USING (seller_id) GROUP BY 1
)
SELECT CAST(count(*) FILTER (WHERE cities > 1) AS BIGINT) AS multi_city_orders FROM per_order
  )) AS row_count
  UNION ALL
  SELECT 'order_count_reconciliation' AS report_name, (SELECT count(*) FROM (
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), p AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_payments)
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) = 1
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM o) AS orders_total,
       (SELECT CAST(count(DISTINCT order_id) AS BIGINT) FROM i) AS orders_with_items,
       (SELECT CAST(count(DISTINCT order_id) AS BIGINT) FROM p) AS orders_with_payments
  )) AS row_count
  UNION ALL
  SELECT 'city_volume_distribution' AS report_name, (SELECT count(*) FROM (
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
  )) AS row_count
)
