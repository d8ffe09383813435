-- Latest fetch per bid: greatest fetched_at, then greatest description, then status (NULL lowest).
WITH r AS (
  SELECT BidID, fetched_at, BidStatus, BidDescription,
         row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                            BidStatus DESC NULLS LAST) AS rn
  FROM portal_bids
), v AS (
  SELECT BidID, count(DISTINCT fetched_at)::INT AS versions FROM portal_bids GROUP BY BidID
)
SELECT r.BidID, r.fetched_at, r.BidStatus, r.BidDescription, v.versions
FROM r JOIN v USING (BidID)
WHERE r.rn = 1
