-- Loader notice rows from the latest fetch of each bid.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), c AS (
  SELECT *,
         CASE WHEN AdvertiseDate IS NULL OR AdvertiseDate = '' THEN NULL
              WHEN regexp_matches(AdvertiseDate, '/Date\((\d+)([+-]\d+)?\)/')
                THEN strftime(epoch_ms(regexp_extract(AdvertiseDate, '/Date\((\d+)([+-]\d+)?\)/', 1)::BIGINT),
                              '%Y-%m-%d %H:%M') || ' UTC'
              ELSE AdvertiseDate END AS adv
  FROM lb
)
SELECT 'bids_statefin_example_gov_' || BidID AS global_notice_id,
       BidID::VARCHAR AS notice_id,
       CASE WHEN BidType = 'Request for Proposal' THEN 'RFP'
            WHEN BidType = 'Invitation for Bid' THEN 'IFB'
            WHEN BidType = 'Req. for Information' THEN 'RFI'
            WHEN BidType IN ('RFQ - Informal', 'RFQ - Formal') THEN 'RFQ'
            WHEN BidType = 'Negotiated Bid' THEN 'Negotiated Bid'
            WHEN BidType = 'MDA - RFx' THEN 'MDA-RFx'
            WHEN BidType IS NULL OR BidType = '' THEN 'Unknown'
            ELSE BidType END AS notice_type,
       CASE WHEN BidType IN ('Invitation for Bid', 'MDA - RFx') THEN 'Commodity_Low_Value'
            WHEN BidType = 'Req. for Information' THEN 'Pre_Sales_Intel'
            ELSE 'Active_Pursuit' END AS notice_base_type,
       coalesce(lower(BidStatus) = 'open', false) AS active,
       try_strptime(nullif(regexp_extract(adv, '(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d')::DATE AS posted_date,
       try_strptime(replace(adv, ' UTC', ''), '%Y-%m-%d %H:%M') AS advertised_datetime,
       coalesce(BidDescription, '') AS title
FROM c
