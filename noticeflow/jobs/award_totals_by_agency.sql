-- Awarded amounts per trimmed, upper-cased agency from each bid's latest payload.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), b AS (
  SELECT upper(regexp_replace(coalesce(Agency, ''), '^\s+|\s+$', '', 'g')) AS agency,
         len(coalesce(AwdVendor, [])) > 0 AS awarded,
         coalesce(list_sum(list_transform(coalesce(AwdVendor, []), lambda a: a.AwardAmount)), 0) AS amount
  FROM lb
)
SELECT agency, count(*) AS bids, count(*) FILTER (WHERE awarded) AS awarded_bids,
       sum(amount)::DECIMAL(38, 2) AS total_award
FROM b GROUP BY agency
