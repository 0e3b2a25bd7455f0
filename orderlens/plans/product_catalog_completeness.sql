-- Per category: products lacking descriptive fields, dimensions, or with zero weight.
SELECT product_category_name AS category, CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE product_name_lenght IS NULL OR product_description_lenght IS NULL
                                OR product_photos_qty IS NULL) AS BIGINT) AS missing_info,
       CAST(count(*) FILTER (WHERE product_weight_g IS NULL OR product_length_cm IS NULL
                                OR product_height_cm IS NULL OR product_width_cm IS NULL) AS BIGINT) AS missing_dimensions,
       CAST(count(*) FILTER (WHERE product_weight_g = 0) AS BIGINT) AS zero_weight
FROM shop_products GROUP BY 1
