SELECT file_id, source_uri, branch_id, http_status,
       CASE WHEN workbooks.file_id IS NULL THEN 'not_found' WHEN http_status = 200 THEN 'fetched' ELSE 'fetch_error' END
           AS outcome,
       CASE WHEN http_status = 200 THEN octet_length(coalesce(file_bytes, ''::BLOB)) END AS n_bytes,
       CASE WHEN http_status = 200 THEN sha256(coalesce(file_bytes, ''::BLOB)) END AS sha256
FROM branch_files LEFT JOIN workbooks USING (file_id)
