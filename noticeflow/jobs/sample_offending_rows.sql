-- The 20 notices with the smallest id whose notice id is a UUID.
SELECT id, notice_id, source_name FROM notices_live
WHERE regexp_full_match(notice_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
ORDER BY id LIMIT 20
