-- Every raw expense row beside its cleaned cells.
WITH stripped AS (
    SELECT *,
           regexp_replace(expense_type, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_type,
           regexp_replace(particulars, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_particulars,
           regexp_replace(transacted_by, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS bare_clerk,
           regexp_replace(transaction_date, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare_date,
           regexp_replace(payment, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare_payment
    FROM expense_rows
),
titles AS (
    -- DuckDB maps case one letter to one, so the two expanding letters of the data are spelt out.
    SELECT bare, coalesce(array_to_string(list_transform(
               regexp_extract_all(bare, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
               lambda word: CASE word[1] WHEN 'ß' THEN 'Ss' WHEN 'ﬁ' THEN 'Fi' ELSE upper(word[1]) END || lower(word[2:])
           ), ''), '') AS title
    FROM (SELECT bare_type AS bare FROM stripped UNION SELECT bare_clerk FROM stripped)
),
fields AS (
    SELECT *,
           regexp_extract(
               regexp_replace(bare_date, '^(\d{1,2})/(\d{1,2})/(\d{4})( [\d:]+)?$', '\3-\1-\2\4'),
               '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T]([01]?\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?$',
               ['y', 'm', 'd', 'h', 'mi', 's', 'f']
           ) AS t,
           CASE WHEN regexp_full_match(bare_payment, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(bare_payment AS DOUBLE) END AS number
    FROM stripped
)
SELECT file_id, row_no, run_date, branch_id, expense_type, transaction_date, payment, particulars, transacted_by, receipt,
       types.title AS expense_name, bare_particulars AS clean_particulars, clerks.title AS clerk,
       CASE WHEN t.y BETWEEN '1678' AND '2261'
            THEN try_cast(concat_ws('-', t.y, t.m, t.d) AS DATE)::TIMESTAMP + to_microseconds(
                ((('0' || t.h)::BIGINT * 60 + ('0' || t.mi)::BIGINT) * 60 + ('0' || t.s)::BIGINT) * 1000000
                + rpad(t.f, 6, '0')::BIGINT)
       END AS transaction_ts,
       CASE WHEN isfinite(number) THEN number END AS amount
FROM fields
LEFT JOIN titles AS types ON types.bare = bare_type
LEFT JOIN titles AS clerks ON clerks.bare = bare_clerk
