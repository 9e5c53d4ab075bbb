-- Landed files whose name ends in .csv, with name and size.
SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_name, strlen(content) AS size_bytes,
       strlen(content) / 1048576.0 AS size_mib, modified_at
FROM point_files WHERE regexp_full_match(regexp_extract(file_path, '([^/]*)$', 1), '.*\.csv')
