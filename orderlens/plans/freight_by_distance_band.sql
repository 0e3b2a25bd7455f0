-- Units and mean freight by haversine distance between seller and customer zip centres.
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
), s AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_sellers)
  WHERE seller_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY seller_id) = 1
), z AS (
  SELECT geolocation_zip_code_prefix AS zip, CAST(sum(geolocation_lat) AS DOUBLE) / count(*) AS lat,
         CAST(sum(geolocation_lng) AS DOUBLE) / count(*) AS lng
  FROM shop_geolocation
  WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34 GROUP BY 1
), d AS (
  SELECT i.freight_value,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(zc.lat - zs.lat) / 2), 2)
              + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2)))) AS km
  FROM i JOIN o USING (order_id) JOIN c USING (customer_id) JOIN s USING (seller_id)
  JOIN z zs ON zs.zip = s.seller_zip_code_prefix JOIN z zc ON zc.zip = c.customer_zip_code_prefix
)
SELECT CASE WHEN km < 100 THEN '0-100' WHEN km < 500 THEN '100-500' WHEN km < 1000 THEN '500-1000' ELSE '1000+' END AS band,
       CAST(count(*) AS BIGINT) AS units,
       CASE WHEN count(freight_value) = 0 THEN NULL ELSE CAST(sum(freight_value) AS DOUBLE) / count(freight_value) END AS mean_freight
FROM d GROUP BY 1
