-- Per bid folder, the first PDF by name mentioning url or rfp, else the first PDF.
WITH f AS (
  SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM bid_files
), p AS (
  SELECT substr(folder, 7)::BIGINT AS bid_id, path, file_name,
         NOT (contains(lower(file_name), 'url') OR contains(lower(file_name), 'rfp')) AS miss
  FROM f WHERE regexp_full_match(folder, 'BidID_\d+') AND ends_with(lower(file_name), '.pdf')
)
SELECT bid_id, path FROM (
  SELECT *, row_number() OVER (PARTITION BY bid_id ORDER BY miss, file_name, path) AS rn FROM p
) WHERE rn = 1
