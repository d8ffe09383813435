-- Production notices, and those whose notice id or global id is a lower-case UUID.
SELECT count(*) AS total,
       count(*) FILTER (WHERE regexp_full_match(notice_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS uuid_notice_id,
       count(*) FILTER (WHERE regexp_full_match(global_notice_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS uuid_global_id
FROM notices_live
