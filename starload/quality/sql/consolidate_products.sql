WITH members AS (
    SELECT * FROM (SELECT DISTINCT * FROM stored_products)
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1 AND product_name IS NOT NULL
)
SELECT *, first(product_id) OVER variants AS survivor_id, first(product_name) OVER variants AS survivor_name,
       (SELECT count(*) FROM stored_inventory_facts AS f WHERE f.product_id = members.product_id) AS facts_moved
FROM members
WINDOW variants AS (PARTITION BY lower(product_name), unit_price ORDER BY product_id)
QUALIFY product_id <> survivor_id
