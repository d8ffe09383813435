-- Accept or reject each fetched body: HTTP error, too small, HTML error page, else ok.
-- Bodies are tested on their hex text: white space bytes of Latin-1, then <!doc or <html in any case.
WITH c AS (
  SELECT url, fetched_at, body,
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
)
SELECT url, fetched_at, reason = 'ok' AS ok, reason, reason = 'ok' AND octet_length(body) > 100 AS reusable FROM c
