-- RFP-number folders matched to the smallest bid whose text carries that number.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), t AS (
  SELECT BidID, coalesce(BidDescription, '') || ' ' || coalesce(BidNumber, '') || ' ' || coalesce(ObjectID, '') AS x FROM lb
), n AS (
  SELECT BidID,
         coalesce(nullif(regexp_extract(x, '(?i)\bGeneral\s+RFP\s+No\.?\s*(\d+)\b', 1), ''),
                  nullif(regexp_extract(x, '(?i)\bGeneral\s+RFP\s*(\d+)\b', 1), ''),
                  nullif(regexp_extract(x, '(?i)\bRFP\s+No\.?\s*(\d+)\b', 1), ''),
                  nullif(regexp_extract(x, '(?i)\bRFP\s*(\d+)\b', 1), ''),
                  nullif(regexp_extract(x, '(?i)\bSole\s+Source\s+No\.?\s*(\d+)\b', 1), ''),
                  nullif(regexp_extract(x, '(?i)\bSole\s+Source\s*(\d+)\b', 1), ''),
                  nullif(regexp_extract(x, '(\d{3,})', 1), '')) AS number
  FROM t
), per AS (SELECT number, min(BidID) AS bid_id, count(*)::INT AS candidates FROM n WHERE number IS NOT NULL GROUP BY number),
f AS (
  SELECT DISTINCT regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder FROM bid_files WHERE contains(path, '/itb_rfps/')
)
SELECT f.folder, per.bid_id, coalesce(per.candidates, 0) AS candidates FROM f LEFT JOIN per ON per.number = f.folder
