SELECT date_id, branch_id, product_id, max(stock_level) AS stock_level, count(*) AS n_copies,
       count(DISTINCT stock_level) > 1 AS levels_differ
FROM stored_inventory_facts
GROUP BY ALL
