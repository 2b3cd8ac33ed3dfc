-- DuckDB's levenshtein counts bytes, so each pair's code points are first mapped to single bytes.
-- uses: clean_expenses
WITH names AS (
    SELECT expense_name, count(*) AS n_rows FROM clean_expenses ANTI JOIN stored_expense_types USING (expense_name) GROUP BY ALL
),
pairs AS (
    SELECT names.expense_name, expense_type_id, s.expense_name AS stored_name,
           regexp_extract_all(lower(names.expense_name), '(?s).') AS a,
           regexp_extract_all(lower(s.expense_name), '(?s).') AS b
    FROM names JOIN stored_expense_types AS s
        ON s.expense_name <> '' AND abs(length(s.expense_name) - length(names.expense_name)) <= 2
),
distances AS (
    SELECT expense_name, expense_type_id AS suggested_id, stored_name AS suggested_name, levenshtein(
               coalesce(array_to_string(list_transform(a, lambda c: chr(list_position(letters, c))), ''), ''),
               coalesce(array_to_string(list_transform(b, lambda c: chr(list_position(letters, c))), ''), '')
           )::INT AS edit_distance
    FROM (SELECT *, list_distinct(a || b) AS letters FROM pairs)
)
SELECT *
FROM names LEFT JOIN (FROM distances WHERE edit_distance <= 2) USING (expense_name)
QUALIFY row_number() OVER (PARTITION BY expense_name ORDER BY edit_distance, suggested_id, suggested_name) = 1
