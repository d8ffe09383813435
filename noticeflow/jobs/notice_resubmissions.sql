-- Bids whose latest payload is open although their notice was closed before it was fetched.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST, BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
)
SELECT BidID AS bid_id, global_notice_id, n.rfx_status AS closed_status, l.BidStatus AS reopened_status,
       modified_on AS closed_at, fetched_at AS reopened_at
FROM latest l JOIN notices_live n ON n.global_notice_id = 'bids_statefin_example_gov_' || l.BidID
WHERE lower(trim(l.BidStatus)) = 'open' AND lower(trim(n.rfx_status)) NOT IN ('open', '') AND fetched_at > modified_on
