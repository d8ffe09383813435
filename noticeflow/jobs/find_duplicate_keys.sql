-- Document (notice_id, source_url) keys held by two or more rows.
SELECT notice_id, source_url, count(*) AS n FROM notice_files_live
WHERE notice_id IS NOT NULL AND source_url IS NOT NULL
GROUP BY notice_id, source_url HAVING count(*) > 1
