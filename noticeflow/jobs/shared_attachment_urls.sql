-- Attachment URLs of the latest payloads named by more than one bid.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), a AS (
  SELECT BidID, unnest(list_filter(coalesce(Attachments, []), lambda x: x.Url IS NOT NULL AND x.Url <> '')).Url AS url
  FROM lb
)
SELECT url, count(DISTINCT BidID) AS bids, min(BidID) AS first_bid, max(BidID) AS last_bid
FROM a GROUP BY url HAVING count(DISTINCT BidID) > 1
