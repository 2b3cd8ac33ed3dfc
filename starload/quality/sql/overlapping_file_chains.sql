-- uses: screened_expenses
WITH RECURSIVE holdings AS (
    SELECT DISTINCT file_id, (branch_id, expense_name, transaction_ts, payment, particulars, transacted_by, receipt) AS expense
    FROM screened_expenses
    WHERE reason IS NULL
),
links AS (
    SELECT DISTINCT a.file_id AS one, b.file_id AS other
    FROM holdings AS a JOIN holdings AS b ON a.expense IS NOT DISTINCT FROM b.expense
),
reached(file_id, origin) AS (
    SELECT DISTINCT file_id, file_id FROM expense_rows
    UNION
    SELECT other, origin FROM reached JOIN links ON one = file_id
)
SELECT file_id, min(origin) AS chain_id, count(*) AS n_files FROM reached GROUP BY file_id
