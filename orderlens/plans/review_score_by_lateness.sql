-- Mean score and low-score share of distinct scored reviews by delivery outcome of the order.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE order_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY order_id) = 1
), r AS (SELECT DISTINCT * FROM shop_order_reviews)
SELECT CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
                 AND o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 'late'
            WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL THEN 'on_time'
            ELSE 'not_delivered' END AS delivery_group,
       CAST(count(*) AS BIGINT) AS reviews, avg(r.review_score) AS mean_score,
       100.0 * count(*) FILTER (WHERE r.review_score IN (1, 2)) / count(*) AS low_pct
FROM r JOIN o USING (order_id) WHERE r.review_score IS NOT NULL GROUP BY 1
