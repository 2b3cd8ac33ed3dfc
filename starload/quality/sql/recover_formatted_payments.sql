-- uses: expense_cells
WITH unread AS (
    SELECT *, regexp_replace(
        translate(
            regexp_replace(payment, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
            '０１２３４５６７８９', '0123456789'
        ),
        '^\p{Sc} ?| ?\p{Sc}$', '', 'g'
    ) AS bare
    FROM expense_cells
    WHERE expense_type IS NOT NULL AND transaction_ts IS NOT NULL AND amount IS NULL
),
plain AS (
    SELECT *, CASE WHEN regexp_full_match(bare, '[1-9]\d{0,2}(,\d{3})+(\.\d+)?') THEN replace(bare, ',', '')
                   WHEN regexp_full_match(bare, '\d+,\d\d?') THEN replace(bare, ',', '.')
                   WHEN regexp_full_match(bare, '\s*\+?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN bare
              END AS number
    FROM unread
)
SELECT file_id, row_no, run_date, branch_id, expense_name, plain.payment AS payment_text, number::DOUBLE AS payment
FROM plain
WHERE try_cast(number AS DOUBLE) > 0 AND isfinite(try_cast(number AS DOUBLE))
