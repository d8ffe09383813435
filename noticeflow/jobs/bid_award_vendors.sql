-- Per awarded vendor: awards, bids, agencies served and total amount, from each bid's latest payload.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), a AS (
  SELECT BidID, upper(regexp_replace(coalesce(Agency, ''), '^\s+|\s+$', '', 'g')) AS agency, unnest(AwdVendor) AS w
  FROM lb
)
SELECT w.VendorName AS vendor_name, w.VendorNumber AS vendor_number, count(*) AS awards,
       count(DISTINCT BidID) AS bids, count(DISTINCT agency) AS agencies,
       coalesce(sum(w.AwardAmount), 0)::DECIMAL(38, 2) AS total_award
FROM a GROUP BY 1, 2
