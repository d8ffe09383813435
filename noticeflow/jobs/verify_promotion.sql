-- The eight verification counts for State Finance Bids on the tables as they are.
SELECT 'staging_notices' AS metric, count(*) FILTER (WHERE source_name = 'State Finance Bids') AS value FROM notices_staging
UNION ALL SELECT 'staging_docs', count(*) FILTER (WHERE source_name = 'State Finance Bids') FROM notice_files_staging
UNION ALL SELECT 'prod_notices_source', count(*) FILTER (WHERE source_name = 'State Finance Bids') FROM notices_live
UNION ALL SELECT 'prod_docs_source', count(*) FILTER (WHERE source_name = 'State Finance Bids') FROM notice_files_live
UNION ALL SELECT 'prod_notices_total', count(*) FROM notices_live
UNION ALL SELECT 'prod_docs_total', count(*) FROM notice_files_live
UNION ALL SELECT 'leaked_urls', count(*) FILTER (WHERE source_name = 'State Finance Bids' AND contains(blob_url, 'srm.buy.example.gov')) FROM notice_files_live
UNION ALL SELECT 'unprefixed_ids', count(*) FILTER (WHERE source_name = 'State Finance Bids' AND NOT starts_with(global_notice_id, 'bids_statefin_example_gov_')) FROM notices_live
