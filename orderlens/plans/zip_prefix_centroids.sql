-- Per zip prefix: readings, outside the box, distinct inside points, centre of inside readings.
SELECT geolocation_zip_code_prefix AS zip_prefix, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE NOT (geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34)) AS BIGINT) AS outside,
       CAST(count(DISTINCT (geolocation_lat, geolocation_lng))
            FILTER (WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34) AS BIGINT) AS distinct_points,
       CAST(sum(geolocation_lat) FILTER (WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34), 0) AS lat,
       CAST(sum(geolocation_lng) FILTER (WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34), 0) AS lng
FROM shop_geolocation GROUP BY 1
