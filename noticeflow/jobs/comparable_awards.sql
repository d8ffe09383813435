-- Per open bid the other awarded bid with the most similar words in its description, compared pair by pair.
WITH p AS (
  SELECT BidID, fetched_at, BidDescription, BidStatus,
         list_sum(list_transform(AwdVendor, lambda a: a.AwardAmount))::DECIMAL(38, 2) AS total
  FROM portal_bids
), b AS (
  SELECT *, list_distinct(regexp_extract_all(lower(coalesce(BidDescription, '')), '\p{L}+')) AS words FROM p
  QUALIFY row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC NULLS LAST, BidDescription DESC NULLS LAST,
                             BidStatus DESC NULLS LAST, total DESC NULLS LAST) = 1
), pairs AS (
  SELECT o.BidID, a.BidID AS award_bid, a.fetched_at, a.total, len(list_intersect(o.words, a.words)) AS common,
         common / (len(o.words) + len(a.words) - common) AS similarity
  FROM b o JOIN b a ON a.total IS NOT NULL AND a.BidID IS DISTINCT FROM o.BidID
  WHERE lower(trim(o.BidStatus)) = 'open'
), best AS (
  SELECT * FROM pairs WHERE common > 0
  QUALIFY row_number() OVER (PARTITION BY BidID ORDER BY similarity DESC, fetched_at DESC NULLS LAST, award_bid) = 1
)
SELECT b.BidID AS bid_id, award_bid, similarity, best.total AS award_total
FROM b LEFT JOIN best ON best.BidID IS NOT DISTINCT FROM b.BidID
WHERE lower(trim(b.BidStatus)) = 'open'
