-- uses: expense_cells
WITH slashed AS (
    SELECT *, regexp_extract(
        transaction_date,
        '^[ \t-\r]*(\d{1,2})/(\d{1,2})/(\d{4})(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?[ \t-\r]*$',
        ['d', 'm', 'y']
    ) AS t
    FROM expense_cells
),
readings AS (
    SELECT file_id, row_no, branch_id, transaction_ts::DATE AS plain_date,
           try_cast(concat_ws('-', t.y, t.m, t.d) AS DATE) AS repaired_date
    FROM slashed
    WHERE t.y BETWEEN '1678' AND '2261'
)
SELECT *
FROM readings
WHERE repaired_date IS NOT NULL AND plain_date IS DISTINCT FROM repaired_date AND branch_id IN (
    SELECT branch_id FROM readings GROUP BY branch_id
    HAVING count(repaired_date) FILTER (plain_date IS NULL) > count(plain_date) FILTER (repaired_date IS NULL)
)
