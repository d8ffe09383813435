-- Stored objects that no staged or production document row points at, per store folder (second path segment).
WITH s AS (SELECT DISTINCT file_path FROM blob_store),
u AS (SELECT file_path FROM notice_files_staging UNION SELECT file_path FROM notice_files_live)
SELECT CASE WHEN len(string_split(file_path, '/')) >= 3 THEN split_part(file_path, '/', 2) ELSE '' END AS folder,
       count(*) AS objects
FROM s WHERE file_path NOT IN (SELECT file_path FROM u WHERE file_path IS NOT NULL)
GROUP BY 1
