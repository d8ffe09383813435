-- Staging notices after upserting the latest payloads: listed columns overwritten, modified_on stamped.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), b AS (
  SELECT 'bids_statefin_example_gov_' || BidID AS g, coalesce(BidDescription, '') AS title,
         coalesce(Agency, '') AS agency, coalesce(BidStatus, '') AS rfx_status,
         coalesce(lower(BidStatus) = 'open', false) AS active,
         try_strptime(nullif(regexp_extract(
           CASE WHEN AdvertiseDate IS NULL OR AdvertiseDate = '' THEN NULL
                WHEN regexp_matches(AdvertiseDate, '/Date\((\d+)([+-]\d+)?\)/')
                  THEN strftime(epoch_ms(regexp_extract(AdvertiseDate, '/Date\((\d+)([+-]\d+)?\)/', 1)::BIGINT), '%Y-%m-%d %H:%M') || ' UTC'
                ELSE AdvertiseDate END, '(\d{4}-\d{2}-\d{2})', 1), ''), '%Y-%m-%d')::DATE AS posted_date
  FROM lb
)
SELECT coalesce(t.global_notice_id, b.g) AS global_notice_id,
       CASE WHEN b.g IS NOT NULL THEN b.title ELSE t.title END AS title,
       CASE WHEN b.g IS NOT NULL THEN b.agency ELSE t.agency END AS agency,
       CASE WHEN b.g IS NOT NULL THEN b.rfx_status ELSE t.rfx_status END AS rfx_status,
       CASE WHEN t.global_notice_id IS NOT NULL THEN t.active ELSE b.active END AS active,
       CASE WHEN t.global_notice_id IS NOT NULL THEN t.posted_date ELSE b.posted_date END AS posted_date,
       CASE WHEN b.g IS NOT NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE t.modified_on END AS modified_on
FROM notices_staging t FULL OUTER JOIN b ON t.global_notice_id = b.g
