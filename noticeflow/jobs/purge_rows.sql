-- Every production notice with whether the UUID purge of State Finance Bids removes it.
SELECT id,
       coalesce(source_name = 'State Finance Bids'
                AND (regexp_full_match(notice_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
                     OR regexp_full_match(global_notice_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')),
                false) AS removed
FROM notices_live
