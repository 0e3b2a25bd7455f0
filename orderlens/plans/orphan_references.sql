-- Referencing rows (as given) whose non-null id has no row in the referenced table.
WITH r AS (
  SELECT 'orders_customer' AS relation, customer_id AS id FROM shop_orders
   WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 'items_order', order_id FROM shop_order_items
   WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'items_product', product_id FROM shop_order_items
   WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT 'items_seller', seller_id FROM shop_order_items
   WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL)
  UNION ALL
  SELECT 'payments_order', order_id FROM shop_order_payments
   WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL
  SELECT 'reviews_order', order_id FROM shop_order_reviews
   WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
), names(relation) AS (
  VALUES ('orders_customer'), ('items_order'), ('items_product'), ('items_seller'), ('payments_order'), ('reviews_order')
)
SELECT n.relation, CAST(count(r.id) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT r.id) AS BIGINT) AS orphan_ids
FROM names n LEFT JOIN r USING (relation) GROUP BY n.relation
