-- Orders whose items come from sellers in more than one city.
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
