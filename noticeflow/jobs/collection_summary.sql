-- Per bid, its collected PDFs (sorted), their count and the bid's type.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), f AS (
  SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM bid_files
), p AS (
  SELECT substr(folder, 7)::BIGINT AS bid_id, file_name FROM f
  WHERE regexp_full_match(folder, 'BidID_\d+') AND ends_with(lower(file_name), '.pdf')
    AND NOT contains(lower(file_name), 'details.json')
    AND NOT regexp_matches(lower(file_name), 'resolved_(00[1-9]|010|011)')
)
SELECT p.bid_id, CASE WHEN any_value(lb.BidType) IS NULL OR any_value(lb.BidType) = '' THEN 'Unknown' ELSE any_value(lb.BidType) END AS rfx_type,
       count(*)::INT AS n_files, list_sort(list(p.file_name)) AS files
FROM p LEFT JOIN lb ON lb.BidID = p.bid_id GROUP BY p.bid_id
