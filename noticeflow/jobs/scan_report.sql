-- Per extracted file: solicitation flag, scan-form URLs (first-seen, distinct), preview and blank flag.
WITH m AS (
  SELECT path, text,
         regexp_extract_all(coalesce(text, ''), 'https?://[\p{L}\p{Nd}.\-]+(?:/[^\s.?#"'']*)?') AS l
  FROM file_texts
)
SELECT path,
       coalesce(regexp_matches(lower(text),
         'request\s+for\s+proposal|\brfp\b|request\s+for\s+quotation|\brfq\b|invitation\s+for\s+bids|\bifb\b|solicitation|procurement\s+opportunity|bid\s+opportunity'),
         false) AND regexp_replace(coalesce(text, ''), '^\s+|\s+$', '', 'g') <> '' AS is_rfp,
       list_filter(l, lambda u, i: list_position(l, u) = i) AS urls,
       left(text, 300) AS preview,
       regexp_replace(coalesce(text, ''), '^\s+|\s+$', '', 'g') = '' AS blank
FROM m
