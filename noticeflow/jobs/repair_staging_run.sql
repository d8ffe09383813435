-- Every staged row with its new number; rows without a source that have a UUID notice id get none.
WITH rows AS (
  SELECT 'notices_staging' AS table_name, global_notice_id, id AS old_id, created_on AS created, notice_id, source_name FROM notices_staging
  UNION ALL
  SELECT 'notice_files_staging', global_notice_id, id, created_at, notice_id, source_name FROM notice_files_staging
), marked AS (
  SELECT *, source_name IS NULL AND coalesce(regexp_full_match(notice_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) AS gone
  FROM rows
)
SELECT table_name, global_notice_id, old_id,
       CASE WHEN NOT gone THEN row_number() OVER (PARTITION BY table_name, gone ORDER BY created, old_id, global_notice_id) END AS new_id
FROM marked
