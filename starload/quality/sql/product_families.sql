-- uses: dim_product, near_duplicate_products
WITH RECURSIVE links AS (
    SELECT lower(name_a) AS one, lower(name_b) AS other FROM near_duplicate_products
    UNION
    SELECT lower(name_b), lower(name_a) FROM near_duplicate_products
),
reached(name, product_id) AS (
    SELECT lower(product_name), min(product_id) FROM dim_product GROUP BY ALL
    UNION
    SELECT other, product_id FROM reached JOIN links ON one = name
)
SELECT member.*, family_id, oldest.product_name AS family_name, count(*) OVER (PARTITION BY family_id) AS family_size
FROM dim_product AS member
JOIN (SELECT name, min(product_id) AS family_id FROM reached GROUP BY ALL) ON name = lower(member.product_name)
JOIN dim_product AS oldest ON oldest.product_id = family_id
