-- Per fetched URL: tries, the first accepted try, and the failed tries before it by reason.
WITH v AS (
  SELECT url, fetched_at,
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
), f AS (SELECT url, min(fetched_at) FILTER (WHERE reason = 'ok') AS first_ok_at FROM v GROUP BY url),
j AS (SELECT v.*, f.first_ok_at, f.first_ok_at IS NULL OR v.fetched_at < f.first_ok_at AS before FROM v JOIN f USING (url))
SELECT url, count(*) AS tries, any_value(first_ok_at) AS first_ok_at,
       count(*) FILTER (WHERE before) AS tries_before_ok,
       count(*) FILTER (WHERE before AND reason = 'http_error') AS http_errors_before,
       count(*) FILTER (WHERE before AND reason = 'too_small') AS too_small_before,
       count(*) FILTER (WHERE before AND reason = 'html_page') AS html_pages_before,
       any_value(first_ok_at) IS NOT NULL AS succeeded
FROM j GROUP BY url
