-- Files whose text only points at URLs, with URL and keyword counts.
WITH m AS (
  SELECT path, coalesce(text, '') AS t,
         list_filter(list_transform(regexp_extract_all(coalesce(text, ''),
                       'https?://[^\s''"<>()\[\]{}|\\^`\x00-\x1f\x7f-\xff]+'),
                       lambda u: regexp_replace(u, '[.,;:!?)]+$', '')),
                     lambda u: length(u) > 10) AS l
  FROM file_texts
), u AS (
  SELECT path, t, list_distinct(l) AS urls, regexp_replace(t, '^\s+|\s+$', '', 'g') AS stripped FROM m
), r AS (
  SELECT *, regexp_replace(regexp_replace(list_reduce(list_prepend(stripped, urls), lambda acc, x: replace(acc, x, '')),
                                          '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS residual,
         (SELECT count(*) FROM unnest(['request for proposal', 'request for quotation', 'invitation for bid', 'rfp', 'rfq',
                 'ifb', 'scope of work', 'specifications', 'terms and conditions', 'section 1', 'section 2', 'article',
                 'whereas', 'agreement', 'contract', 'vendor', 'offeror', 'proposal', 'bid', 'procurement',
                 'department', 'agency']) AS k(w) WHERE contains(lower(t), k.w))::INT AS keyword_count
  FROM u
)
SELECT path, len(urls)::INT AS url_count, keyword_count,
       stripped <> '' AND len(urls) > 0 AND ((length(stripped) < 500 AND length(residual) < 100) OR keyword_count < 2) AS is_pointer
FROM r
