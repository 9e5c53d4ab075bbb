-- Landed files checked against the checksum manifest.
SELECT coalesce(m.file_path, p.file_path) AS file_path,
       CASE WHEN m.file_path IS NULL THEN 'unlisted' WHEN p.file_path IS NULL THEN 'missing'
            WHEN lower(m.sha256) = sha256(p.content) THEN 'pass' ELSE 'mismatch' END AS status,
       m.sha256 AS expected_sha256, CASE WHEN p.file_path IS NOT NULL THEN sha256(p.content) END AS actual_sha256
FROM checksum_manifest m FULL JOIN point_files p ON m.file_path = p.file_path
