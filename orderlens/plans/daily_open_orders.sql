WITH valid AS (
    SELECT min(order_status) AS status, min(order_purchase_timestamp) AS bought,
           min(order_delivered_customer_date) AS delivered, min(order_estimated_delivery_date) AS due
    FROM (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL)
    GROUP BY order_id HAVING count(*) = 1
), under_way AS (
    SELECT * FROM valid
    WHERE status IN ('approved', 'invoiced', 'processing', 'shipped')
       OR (status = 'delivered' AND delivered IS NOT NULL)
), days AS (
    SELECT CAST(unnest(generate_series(min(CAST(bought AS date)), max(CAST(bought AS date)), INTERVAL 1 DAY)) AS date) AS day
    FROM under_way
)
SELECT day, count(*) FILTER (WHERE bought IS NOT NULL) AS open_orders,
       count(*) FILTER (WHERE due < day + INTERVAL 1 DAY) AS overdue_orders
FROM days LEFT JOIN under_way
  ON bought < day + INTERVAL 1 DAY AND (delivered IS NULL OR delivered >= day + INTERVAL 1 DAY)
GROUP BY day
