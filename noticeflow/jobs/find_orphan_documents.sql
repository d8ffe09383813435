-- Documents whose notice key matches no production notice.
SELECT id, global_notice_id FROM notice_files_live d
WHERE global_notice_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM notices_live n WHERE n.global_notice_id = d.global_notice_id)
