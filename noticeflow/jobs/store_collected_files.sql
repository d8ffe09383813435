-- Store action for each bid file: reused when already stored, else uploaded, or failed when empty.
WITH f AS (
  SELECT path, content, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM bid_files
), t AS (
  SELECT path, content, 'notices/' || substr(folder, 7)::BIGINT || '/' || file_name AS target_path,
         lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS ext
  FROM f WHERE regexp_full_match(folder, 'BidID_\d+')
)
SELECT path, target_path,
       CASE ext WHEN 'pdf' THEN 'application/pdf' WHEN 'doc' THEN 'application/msword'
                WHEN 'docx' THEN 'application/vnd.openxmlformats-officedocument.wordprocessingml.document'
                WHEN 'xlsx' THEN 'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet'
                WHEN 'xls' THEN 'application/vnd.ms-excel' WHEN 'zip' THEN 'application/zip'
                WHEN 'txt' THEN 'text/plain' WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg'
                WHEN 'png' THEN 'image/png' ELSE 'application/octet-stream' END AS mime_type,
       CASE WHEN EXISTS (SELECT 1 FROM blob_store b WHERE b.file_path = t.target_path) THEN 'reused'
            WHEN octet_length(content) > 0 THEN 'uploaded' ELSE 'failed' END AS status
FROM t
