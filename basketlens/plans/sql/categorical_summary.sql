SELECT 'product_id_with_size' AS column_name,
       (SELECT count(product_id_with_size) FROM products)::BIGINT AS count,
       (SELECT count(DISTINCT product_id_with_size) FROM products)::BIGINT AS unique,
       (SELECT product_id_with_size FROM products WHERE product_id_with_size IS NOT NULL GROUP BY product_id_with_size ORDER BY count(*) DESC, product_id_with_size ASC LIMIT 1) AS top,
       (SELECT count(*) FROM products WHERE product_id_with_size IS NOT NULL GROUP BY product_id_with_size ORDER BY count(*) DESC, product_id_with_size ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'product_id' AS column_name,
       (SELECT count(product_id) FROM products)::BIGINT AS count,
       (SELECT count(DISTINCT product_id) FROM products)::BIGINT AS unique,
       (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id ASC LIMIT 1) AS top,
       (SELECT count(*) FROM products WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'category' AS column_name,
       (SELECT count(category) FROM products)::BIGINT AS count,
       (SELECT count(DISTINCT category) FROM products)::BIGINT AS unique,
       (SELECT category FROM products WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category ASC LIMIT 1) AS top,
       (SELECT count(*) FROM products WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'collection' AS column_name,
       (SELECT count(collection) FROM products)::BIGINT AS count,
       (SELECT count(DISTINCT collection) FROM products)::BIGINT AS unique,
       (SELECT collection FROM products WHERE collection IS NOT NULL GROUP BY collection ORDER BY count(*) DESC, collection ASC LIMIT 1) AS top,
       (SELECT count(*) FROM products WHERE collection IS NOT NULL GROUP BY collection ORDER BY count(*) DESC, collection ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'color' AS column_name,
       (SELECT count(color) FROM products)::BIGINT AS count,
       (SELECT count(DISTINCT color) FROM products)::BIGINT AS unique,
       (SELECT color FROM products WHERE color IS NOT NULL GROUP BY color ORDER BY count(*) DESC, color ASC LIMIT 1) AS top,
       (SELECT count(*) FROM products WHERE color IS NOT NULL GROUP BY color ORDER BY count(*) DESC, color ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'metal' AS column_name,
       (SELECT count(metal) FROM products)::BIGINT AS count,
       (SELECT count(DISTINCT metal) FROM products)::BIGINT AS unique,
       (SELECT metal FROM products WHERE metal IS NOT NULL GROUP BY metal ORDER BY count(*) DESC, metal ASC LIMIT 1) AS top,
       (SELECT count(*) FROM products WHERE metal IS NOT NULL GROUP BY metal ORDER BY count(*) DESC, metal ASC LIMIT 1)::BIGINT AS freq
UNION ALL
SELECT 'theme' AS column_name,
       (SELECT count(theme) FROM products)::BIGINT AS count,
       (SELECT count(DISTINCT theme) FROM products)::BIGINT AS unique,
       (SELECT theme FROM products WHERE theme IS NOT NULL GROUP BY theme ORDER BY count(*) DESC, theme ASC LIMIT 1) AS top,
       (SELECT count(*) FROM products WHERE theme IS NOT NULL GROUP BY theme ORDER BY count(*) DESC, theme ASC LIMIT 1)::BIGINT AS freq
