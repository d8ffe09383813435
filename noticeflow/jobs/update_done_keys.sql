-- The resume key set plus the keys of every accepted download, each once.
WITH ok AS (
  SELECT DISTINCT url FROM fetch_log
  WHERE status = 200 AND octet_length(body) >= 100
    AND NOT regexp_matches(left(hex(body), 10), '^3C(21(64|44)(6F|4F)(63|43)|(68|48)(74|54)(6D|4D)(6C|4C))')
), a AS (
  SELECT DISTINCT BidID, unnest(Attachments).Url AS url FROM portal_bids
)
SELECT key FROM done_keys
UNION
SELECT a.BidID || ':' || a.url FROM a JOIN ok USING (url)
