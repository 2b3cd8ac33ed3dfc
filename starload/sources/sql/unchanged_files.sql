WITH versions AS (
    SELECT *, file_bytes IS DISTINCT FROM lag(file_bytes) OVER (PARTITION BY feed, source_uri ORDER BY run_date) AS fresh
    FROM branch_files JOIN workbooks USING (file_id)
    WHERE http_status = 200 AND octet_length(file_bytes) > 0
)
SELECT stale.file_id, stale.feed, stale.branch_id, stale.run_date, original.file_id AS original_file_id,
       (stale.run_date - original.run_date)::INT AS days_stale
FROM (FROM versions WHERE NOT fresh) AS stale
ASOF JOIN (FROM versions WHERE fresh) AS original
    ON stale.feed = original.feed AND stale.source_uri = original.source_uri AND stale.run_date >= original.run_date
