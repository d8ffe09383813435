-- Production documents after merging every staged document on (global notice id, file name).
SELECT coalesce(p.global_notice_id, s.global_notice_id) AS global_notice_id,
       coalesce(p.file_name, s.file_name) AS file_name,
       CASE WHEN s.global_notice_id IS NOT NULL THEN s.notice_id ELSE p.notice_id END AS notice_id,
       CASE WHEN p.global_notice_id IS NOT NULL AND s.global_notice_id IS NOT NULL THEN coalesce(s.blob_url, p.blob_url)
            WHEN s.global_notice_id IS NOT NULL THEN s.blob_url ELSE p.blob_url END AS blob_url,
       CASE WHEN p.global_notice_id IS NOT NULL THEN p.file_path ELSE s.file_path END AS file_path,
       CASE WHEN p.global_notice_id IS NOT NULL AND s.global_notice_id IS NOT NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00'
            WHEN s.global_notice_id IS NOT NULL THEN s.updated_at ELSE p.updated_at END AS updated_at
FROM notice_files_live p FULL OUTER JOIN notice_files_staging s
  ON s.global_notice_id = p.global_notice_id AND s.file_name = p.file_name
