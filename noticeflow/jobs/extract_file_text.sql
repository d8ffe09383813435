-- Text of each collected file: structured types and archives fail on these bodies unless empty.
-- Plain-text types are stated for UTF-8 bodies; PDF and XLS need an extractor.
WITH f AS (
  SELECT path, content, lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) AS ext
  FROM bid_files
)
SELECT path,
       CASE WHEN octet_length(content) = 0 THEN ''
            WHEN ext IN ('txt', 'json', 'html', 'htm', 'xml', 'md') THEN decode(content)
            ELSE '' END AS text,
       CASE WHEN octet_length(content) = 0 THEN 'ok'
            WHEN ext IN ('txt', 'json', 'html', 'htm', 'xml', 'md') THEN 'ok'
            WHEN ext IN ('pdf', 'xls') THEN 'needs_extractor'
            WHEN ext IN ('docx', 'xlsx') THEN 'error'
            ELSE 'unsupported' END AS status
FROM f
