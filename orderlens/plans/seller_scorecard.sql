-- Per seller with valid items: orders, units, goods, delivered and late orders, mean review score.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), s AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_sellers)
  WHERE seller_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
), r AS (SELECT DISTINCT * FROM shop_order_reviews), so AS (
  SELECT i.seller_id, i.order_id, count(*) AS units, sum(i.price) AS goods
  FROM i WHERE i.seller_id IN (SELECT seller_id FROM s) GROUP BY 1, 2
), sc AS (SELECT order_id, sum(review_score) AS ssum, count(*) AS n FROM r WHERE review_score IS NOT NULL GROUP BY 1)
SELECT so.seller_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(so.units) AS BIGINT) AS units,
       CAST(sum(so.goods) AS DECIMAL(22, 2)) AS goods_value,
       CAST(count(*) FILTER (WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
                               AND o.order_delivered_customer_date > o.order_estimated_delivery_date) AS BIGINT) AS late_orders,
       CAST(sum(sc.ssum) AS DOUBLE) / sum(sc.n) AS mean_score
FROM so LEFT JOIN o USING (order_id) LEFT JOIN sc USING (order_id) GROUP BY 1
