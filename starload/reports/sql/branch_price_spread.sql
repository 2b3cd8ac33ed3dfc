-- uses: clean_inventory
SELECT run_date, product_name, count(*) AS n_branches, min(price) AS lowest_price,
       list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, max(price) AS highest_price,
       first(branch_id ORDER BY price, branch_id) AS cheapest_branch_id,
       first(branch_id ORDER BY price DESC, branch_id) AS dearest_branch_id
FROM (SELECT run_date, product_name, branch_id, min(unit_price) AS price FROM clean_inventory GROUP BY ALL)
GROUP BY run_date, product_name
HAVING count(DISTINCT price) > 1
