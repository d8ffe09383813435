-- Production notices after merging every staged notice: staged values unless NULL, preserved columns kept.
SELECT coalesce(p.global_notice_id, s.global_notice_id) AS global_notice_id,
       CASE WHEN p.global_notice_id IS NOT NULL AND s.global_notice_id IS NOT NULL THEN coalesce(s.title, p.title)
            WHEN s.global_notice_id IS NOT NULL THEN s.title ELSE p.title END AS title,
       CASE WHEN p.global_notice_id IS NOT NULL AND s.global_notice_id IS NOT NULL THEN coalesce(s.agency, p.agency)
            WHEN s.global_notice_id IS NOT NULL THEN s.agency ELSE p.agency END AS agency,
       CASE WHEN p.global_notice_id IS NOT NULL THEN p.files_processed ELSE s.files_processed END AS files_processed,
       p.classification AS classification,
       CASE WHEN p.global_notice_id IS NOT NULL THEN p.created_on ELSE s.created_on END AS created_on,
       CASE WHEN p.global_notice_id IS NOT NULL AND s.global_notice_id IS NOT NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00'
            WHEN s.global_notice_id IS NOT NULL THEN s.modified_on ELSE p.modified_on END AS modified_on
FROM notices_live p FULL OUTER JOIN notices_staging s ON s.global_notice_id = p.global_notice_id
