-- Collected PDFs outside the skip list, with a by-type folder and a flat collection name.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), f AS (
  SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM bid_files
), p AS (
  SELECT substr(folder, 7)::BIGINT AS bid_id, path, file_name FROM f
  WHERE regexp_full_match(folder, 'BidID_\d+') AND ends_with(lower(file_name), '.pdf')
    AND NOT contains(lower(file_name), 'details.json')
    AND NOT regexp_matches(lower(file_name), 'resolved_(00[1-9]|010|011)_')
)
SELECT p.path, p.bid_id,
       regexp_replace(CASE WHEN lb.BidType IS NULL OR lb.BidType = '' THEN 'Unknown' ELSE lb.BidType END, '[ \-]', '_', 'g') AS type_folder,
       left(regexp_replace('BidID_' || p.bid_id || CASE WHEN lb.BidNumber IS NULL OR lb.BidNumber = '' THEN '' ELSE '_' || lb.BidNumber END
                           || '_' || p.file_name, '[<>:"/\\|?*]', '_', 'g'), 200) AS dest_name
FROM p LEFT JOIN lb ON lb.BidID = p.bid_id
