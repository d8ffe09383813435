-- Production documents, those without text filled from their collected file.
WITH texts AS (
  SELECT 'notices/' || regexp_extract(path, '^file:/data/rfps/BidID_([0-9]+)/([^/]+)$', 1) || '/' ||
         regexp_extract(path, '^file:/data/rfps/BidID_([0-9]+)/([^/]+)$', 2) AS file_path, text
  FROM file_texts WHERE status = 'ok' AND regexp_matches(text, '\S') AND regexp_matches(path, '^file:/data/rfps/BidID_([0-9]+)/([^/]+)$')
)
SELECT id, CASE WHEN hit THEN text ELSE extracted_text END AS extracted_text, is_text_extracted OR hit AS is_text_extracted, hit AS loaded
FROM (SELECT d.*, t.text, t.text IS NOT NULL AND NOT coalesce(is_text_extracted, false) AS hit FROM notice_files_live d LEFT JOIN texts t USING (file_path))
