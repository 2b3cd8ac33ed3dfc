-- Every pair of branches with a product in common: what similar_branch_assortments searches.
WITH assortments AS (
    SELECT branch_id, product_id, count(*) OVER (PARTITION BY branch_id) AS size
    FROM (SELECT DISTINCT branch_id, product_id FROM stored_inventory_facts)
)
SELECT a.branch_id AS branch_a, b.branch_id AS branch_b, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM assortments AS a JOIN assortments AS b ON a.product_id = b.product_id AND a.branch_id < b.branch_id
GROUP BY a.branch_id, b.branch_id, a.size, b.size
