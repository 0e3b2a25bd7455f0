-- The valid orders: exact copies once; ids that are null or held by two different rows left out.
SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
