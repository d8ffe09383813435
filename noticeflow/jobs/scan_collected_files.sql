-- Collected files with a supported extension: folder, name, extension, size and bid id of the folder.
WITH f AS (
  SELECT path, length,
         regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder,
         regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM bid_files
), e AS (SELECT *, lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS ext FROM f)
SELECT path, folder, file_name, ext, length AS size,
       CASE WHEN regexp_full_match(folder, 'BidID_\d+') THEN try_cast(substr(folder, 7) AS BIGINT) END AS bid_id
FROM e WHERE ext IN ('pdf', 'doc', 'docx', 'xls', 'xlsx', 'zip', 'txt')
