-- Files per lower-cased extension, and stored objects per type folder.
SELECT 'files' AS kind, lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) AS group_value,
       count(*) AS n
FROM bid_files GROUP BY 2
UNION ALL
SELECT 'store', split_part(file_path, '/', 2), count(*) FROM blob_store
WHERE len(string_split(file_path, '/')) >= 3 GROUP BY 2
