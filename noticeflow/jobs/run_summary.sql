-- Counters of the download pass over every bid's attachment plan.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), p AS (
  SELECT BidID, unnest(list_filter(coalesce(Attachments, []), lambda x: x.Url IS NOT NULL AND x.Url <> '')).Url AS url
  FROM lb
), v AS (
  SELECT url,
         CASE WHEN status <> 200 THEN 'http_error'
              WHEN octet_length(body) < 100 THEN 'too_small'
              WHEN coalesce(contains(lower(content_type), 'html'), false)
                   AND regexp_matches(left(hex(body), 1024),
                       '^(09|0A|0B|0C|0D|1C|1D|1E|1F|20|85|A0)*3C(21(64|44)(6F|4F)(63|43)|(68|48)(74|54)(6D|4D)(6C|4C))')
                THEN 'html_page'
              WHEN regexp_full_match(left(hex(body), 10), '3C(21(64|44)(6F|4F)(63|43)|(68|48)(74|54)(6D|4D)(6C|4C))')
                THEN 'html_page'
              ELSE 'ok' END AS reason
  FROM fetch_log
), t AS (SELECT url, count(*) AS tries, count(*) FILTER (WHERE reason = 'ok') AS accepted FROM v GROUP BY url),
f AS (
  SELECT p.*, (p.BidID || ':' || p.url) IN (SELECT key FROM done_keys) AS done, t.tries, t.accepted
  FROM p LEFT JOIN t USING (url)
)
SELECT (SELECT count(DISTINCT BidID) FROM portal_bids) AS processed,
       count(*) AS planned,
       count(*) FILTER (WHERE done) AS skipped,
       count(*) FILTER (WHERE NOT done AND accepted > 0) AS downloaded,
       count(*) FILTER (WHERE NOT done AND tries > 0 AND accepted = 0) AS failed,
       count(*) FILTER (WHERE NOT done AND tries IS NULL) AS not_tried
FROM f
