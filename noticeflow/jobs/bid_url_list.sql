-- Each bid's HTTP(S) URLs: form URL then attachment URLs, stripped, first occurrence kept.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), c AS (
  SELECT BidID AS bid_id,
         list_filter(
           list_transform(list_concat([PDFUrl], list_transform(coalesce(Attachments, []), lambda x: x.Url)),
                          lambda u: regexp_replace(u, '^\s+|\s+$', '', 'g')),
           lambda u: starts_with(u, 'http://') OR starts_with(u, 'https://')) AS l
  FROM lb
), d AS (
  SELECT bid_id, list_filter(l, lambda u, i: list_position(l, u) = i) AS urls FROM c
)
SELECT bid_id, urls, len(urls)::INT AS n_urls FROM d
