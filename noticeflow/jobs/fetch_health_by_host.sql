-- Per upstream host: tries, URLs, accepted bodies, each rejection reason and URLs that never succeeded.
WITH v AS (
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
), u AS (
  SELECT url, count(*) AS tries, count(*) FILTER (WHERE reason = 'ok') AS accepted,
         count(*) FILTER (WHERE reason = 'http_error') AS http_errors,
         count(*) FILTER (WHERE reason = 'too_small') AS too_small,
         count(*) FILTER (WHERE reason = 'html_page') AS html_pages
  FROM v GROUP BY url
)
SELECT coalesce(nullif(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)', 1), ''), '') AS host,
       sum(tries)::BIGINT AS tries, count(*) AS urls, sum(accepted)::BIGINT AS accepted,
       sum(http_errors)::BIGINT AS http_errors, sum(too_small)::BIGINT AS too_small,
       sum(html_pages)::BIGINT AS html_pages, count(*) FILTER (WHERE accepted = 0) AS failed_urls
FROM u GROUP BY 1
