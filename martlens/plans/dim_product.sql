-- Product dimension: cleaned product plus package volume as BIGINT.
SELECT p.product_id, COALESCE(c.product_category_name_english, 'unknown') AS category_en,
       p.product_weight_g AS weight_g, p.product_length_cm AS length_cm,
       p.product_height_cm AS height_cm, p.product_width_cm AS width_cm,
       p.product_photos_qty AS photos_qty, p.product_description_lenght AS desc_length,
       p.product_length_cm::BIGINT * p.product_height_cm::BIGINT * p.product_width_cm::BIGINT AS volume_cm3
FROM products p LEFT JOIN categories c ON p.product_category_name = c.product_category_name
