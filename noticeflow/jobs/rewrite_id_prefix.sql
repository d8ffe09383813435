-- Notice ids of State Finance Bids with the old prefix rewritten to the source key.
WITH c AS (
  SELECT id, global_notice_id AS g,
         coalesce(source_name = 'State Finance Bids' AND global_notice_id LIKE 'portal_old_%'
                  AND global_notice_id NOT LIKE 'bids_statefin_example_gov_%', false) AS changed
  FROM notices_live
)
SELECT id, CASE WHEN changed THEN replace(g, 'portal_old_', 'bids_statefin_example_gov_') ELSE g END AS global_notice_id,
       changed
FROM c
