-- Verification counts after merging every staged notice and document into production (no source filter).
WITH pn AS (
  SELECT global_notice_id FROM notices_live
  UNION SELECT global_notice_id FROM notices_staging
), pd AS (
  SELECT d.global_notice_id, d.file_name, d.blob_url FROM notice_files_live d
  WHERE NOT EXISTS (SELECT 1 FROM notice_files_staging s
                    WHERE s.global_notice_id = d.global_notice_id AND s.file_name = d.file_name)
  UNION ALL
  SELECT s.global_notice_id, s.file_name, coalesce(s.blob_url, d.blob_url)
  FROM notice_files_staging s LEFT JOIN notice_files_live d
    ON s.global_notice_id = d.global_notice_id AND s.file_name = d.file_name
)
SELECT 'staging_notices' AS metric, (SELECT count(*) FROM notices_staging) AS value
UNION ALL SELECT 'staging_docs', (SELECT count(*) FROM notice_files_staging)
UNION ALL SELECT 'prod_notices_source', (SELECT count(*) FROM pn)
UNION ALL SELECT 'prod_docs_source', (SELECT count(*) FROM pd)
UNION ALL SELECT 'prod_notices_total', (SELECT count(*) FROM pn)
UNION ALL SELECT 'prod_docs_total', (SELECT count(*) FROM pd)
UNION ALL SELECT 'leaked_urls', (SELECT count(*) FROM pd WHERE contains(blob_url, 'srm.buy.example.gov'))
UNION ALL SELECT 'unprefixed_ids', (SELECT count(*) FROM pn WHERE NOT starts_with(global_notice_id, 'bids_statefin_example_gov_'))
