-- Successive distinct fetches of a bid whose status or description differ.
WITH d AS (SELECT DISTINCT BidID, fetched_at, BidDescription, BidStatus FROM portal_bids),
o AS (
  SELECT *, lag(fetched_at) OVER w AS from_at, lag(BidStatus) OVER w AS old_status,
         lag(BidDescription) OVER w AS old_desc, row_number() OVER w AS n
  FROM d WINDOW w AS (PARTITION BY BidID ORDER BY fetched_at, BidDescription NULLS FIRST, BidStatus NULLS FIRST)
)
SELECT BidID, from_at, fetched_at AS to_at, old_status, BidStatus AS new_status,
       old_desc IS DISTINCT FROM BidDescription AS description_changed
FROM o
WHERE n > 1 AND (old_status IS DISTINCT FROM BidStatus OR old_desc IS DISTINCT FROM BidDescription)
