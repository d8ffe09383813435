-- Notices with a payload: status and dates of the latest fetch; of rows that tie as the latest, the latest dates.
WITH parts AS (
  SELECT *, rank() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST, BidStatus DESC NULLS LAST) AS rn
  FROM portal_bids
), days AS (
  SELECT BidID, coalesce(BidStatus, '') AS status, list_transform([AdvertiseDate, SubmissionDate, OpeningDate], lambda d:
           CASE WHEN regexp_full_match(d, '/Date\(\d+([+-]\d+)?\)/')
                THEN make_timestamp(regexp_extract(d, '\d+')::BIGINT * 1000)::DATE
                ELSE try_cast(nullif(regexp_extract(d, '\d{4}-\d{2}-\d{2}'), '') AS DATE) END) AS d
  FROM parts WHERE rn = 1
), latest AS (SELECT BidID, any_value(status) AS status, max(d[1]) AS d1, max(d[2]) AS d2, max(d[3]) AS d3 FROM days GROUP BY BidID),
fresh AS (
  SELECT n.*, l.status, lower(l.status) = 'open' AS new_active, coalesce(d1, posted_date) AS p, coalesce(d2, response_deadline) AS r, coalesce(d3, bid_opening_date) AS o
  FROM latest l JOIN notices_live n ON n.global_notice_id = 'bids_statefin_example_gov_' || l.BidID
)
SELECT global_notice_id, status AS rfx_status, new_active AS active, p AS posted_date, r AS response_deadline, o AS bid_opening_date,
       (status, status, status, new_active, p, r, o) IS DISTINCT FROM
       (lifecycle_stage, rfx_status, bid_status, active, posted_date, response_deadline, bid_opening_date) AS changed
FROM fresh
