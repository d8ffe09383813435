-- Documents of State Finance Bids with upstream blob URLs blanked and stamped at 2026-07-01.
WITH c AS (
  SELECT id, blob_url, updated_at,
         coalesce(source_name = 'State Finance Bids' AND contains(blob_url, 'srm.buy.example.gov'), false) AS hit
  FROM notice_files_live
)
SELECT id, CASE WHEN hit THEN '' ELSE blob_url END AS blob_url,
       CASE WHEN hit THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE updated_at END AS updated_at
FROM c
