WITH cells AS (
    SELECT 'expense' AS feed, column_name, cell
    FROM expense_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (expense_type, transaction_date, payment, particulars, transacted_by, receipt)
    )
    UNION ALL
    SELECT 'inventory', column_name, cell
    FROM inventory_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (description, unit_cost, qty_out_stock))
),
counted AS (SELECT *, count(cell) OVER (PARTITION BY feed, column_name, cell) AS n FROM cells)
SELECT feed, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(*) FILTER (regexp_full_match(cell, '[\pZ\t-\r\x1c-\x1f\x85]*')) AS n_blank,
       count(*) FILTER (regexp_matches(cell, '^$|^[\pZ\t-\r\x1c-\x1f\x85]|[\pZ\t-\r\x1c-\x1f\x85]$')) - n_blank AS n_padded,
       count(DISTINCT cell) AS n_distinct, max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count
FROM counted
GROUP BY feed, column_name
