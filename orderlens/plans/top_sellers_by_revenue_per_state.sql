-- Five sellers with the highest goods value in each seller state; ties by seller id.
WITH i AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_order_items)
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), s AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_sellers)
  WHERE seller_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
), g AS (
  SELECT s.seller_state, i.seller_id, CAST(sum(i.price) AS DECIMAL(22, 2)) AS goods_value
  FROM i JOIN s USING (seller_id) GROUP BY 1, 2
), rk AS (
  SELECT *, row_number() OVER (PARTITION BY seller_state ORDER BY goods_value DESC NULLS LAST, seller_id) AS state_rank FROM g
)
SELECT seller_state, seller_id, goods_value, CAST(state_rank AS BIGINT) AS state_rank FROM rk WHERE state_rank <= 5
