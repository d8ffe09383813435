-- Per bid, the latest payload's status, agency, text, converted dates and attachment counts.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), a AS (
  SELECT BidID, unnest(list_filter(coalesce(Attachments, []), lambda x: x.Url IS NOT NULL AND x.Url <> '')).Url AS url
  FROM lb
), cnt AS (
  SELECT a.BidID, count(*)::INT AS attachment_count,
         count(*) FILTER (WHERE d.key IS NULL)::INT AS pending_downloads
  FROM a LEFT JOIN (SELECT DISTINCT key FROM done_keys) d ON d.key = a.BidID || ':' || a.url
  GROUP BY a.BidID
)
SELECT lb.BidID AS bid_id, BidStatus AS rfx_status, Agency AS agency, BidDescription AS description,
       CASE WHEN AdvertiseDate IS NULL OR AdvertiseDate = '' THEN NULL
            WHEN regexp_matches(AdvertiseDate, '/Date\((\d+)([+-]\d+)?\)/')
              THEN strftime(epoch_ms(regexp_extract(AdvertiseDate, '/Date\((\d+)([+-]\d+)?\)/', 1)::BIGINT), '%Y-%m-%d %H:%M') || ' UTC'
            ELSE AdvertiseDate END AS advertised_date,
       CASE WHEN SubmissionDate IS NULL OR SubmissionDate = '' THEN NULL
            WHEN regexp_matches(SubmissionDate, '/Date\((\d+)([+-]\d+)?\)/')
              THEN strftime(epoch_ms(regexp_extract(SubmissionDate, '/Date\((\d+)([+-]\d+)?\)/', 1)::BIGINT), '%Y-%m-%d %H:%M') || ' UTC'
            ELSE SubmissionDate END AS submission_date,
       CASE WHEN OpeningDate IS NULL OR OpeningDate = '' THEN NULL
            WHEN regexp_matches(OpeningDate, '/Date\((\d+)([+-]\d+)?\)/')
              THEN strftime(epoch_ms(regexp_extract(OpeningDate, '/Date\((\d+)([+-]\d+)?\)/', 1)::BIGINT), '%Y-%m-%d %H:%M') || ' UTC'
            ELSE OpeningDate END AS opening_date,
       coalesce(cnt.attachment_count, 0) AS attachment_count,
       coalesce(cnt.pending_downloads, 0) AS pending_downloads
FROM lb LEFT JOIN cnt ON cnt.BidID = lb.BidID
