-- Per path: collected file, stored object and document row membership.
WITH f AS (
  SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM bid_files
), fp AS (
  SELECT DISTINCT 'notices/' || substr(folder, 7)::BIGINT || '/' || file_name AS path FROM f
  WHERE regexp_full_match(folder, 'BidID_\d+')
    AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) IN ('pdf', 'doc', 'docx', 'xls', 'xlsx', 'zip', 'txt')
), sp AS (SELECT DISTINCT file_path AS path FROM blob_store),
tp AS (SELECT DISTINCT file_path AS path FROM notice_files_staging),
a AS (SELECT path FROM fp UNION SELECT path FROM sp UNION SELECT path FROM tp)
SELECT a.path, a.path IN (SELECT path FROM fp) AS in_files, a.path IN (SELECT path FROM sp) AS in_store,
       a.path IN (SELECT path FROM tp) AS in_table
FROM a
