-- Dry-run counts of promoting every staged notice: rows, inserts, updates and column-list sizes.
WITH cols AS (
  SELECT column_name FROM (DESCRIBE notices_live)
  INTERSECT SELECT column_name FROM (DESCRIBE notices_staging)
), c AS (
  SELECT count(*)::INT AS shared_columns,
         count(*) FILTER (WHERE column_name IN ('created_on', 'created_by_id', 'is_vector', 'vector_model',
           'vector_updated_at', 'files_processed', 'vectors_processed', 'storing_file_error',
           'storing_vectors_error', 'classification', 'reasoning', 'classification_calculated',
           'relevant_company', 'change_log'))::INT AS preserved_columns
  FROM cols
)
SELECT (SELECT count(*) FROM notices_staging) AS source_rows,
       (SELECT count(*) FROM notices_staging s WHERE NOT EXISTS
          (SELECT 1 FROM notices_live p WHERE p.global_notice_id = s.global_notice_id)) AS inserts,
       (SELECT count(*) FROM notices_staging s WHERE EXISTS
          (SELECT 1 FROM notices_live p WHERE p.global_notice_id = s.global_notice_id)) AS updates,
       shared_columns, preserved_columns,
       (shared_columns - preserved_columns - 3)::INT AS updated_columns
FROM c
