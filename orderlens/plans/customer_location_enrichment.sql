-- Every valid customer with the centre of its zip prefix.
WITH c AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_customers)
  WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
), z AS (
  SELECT geolocation_zip_code_prefix AS zip, CAST(sum(geolocation_lat) AS DOUBLE) / count(*) AS lat,
         CAST(sum(geolocation_lng) AS DOUBLE) / count(*) AS lng
  FROM shop_geolocation
  WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34 GROUP BY 1
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, z.lat, z.lng
FROM c LEFT JOIN z ON z.zip = c.customer_zip_code_prefix
