-- Dense notice ids from 1 by creation time (NULL last), then old id.
SELECT global_notice_id, id AS old_id,
       row_number() OVER (ORDER BY created_on ASC NULLS LAST, id ASC) AS new_id
FROM notices_live
