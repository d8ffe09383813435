-- Distinct URLs of each extracted text in first-seen order, trailing punctuation removed.
WITH m AS (
  SELECT path, list_transform(regexp_extract_all(text, 'https?://[^\s"''<>\[\]]+'),
                              lambda u: regexp_replace(u, '[.,;)]+$', '')) AS l
  FROM file_texts
), d AS (SELECT path, list_filter(l, lambda u, i: list_position(l, u) = i) AS urls FROM m)
SELECT path, generate_subscripts(urls, 1)::INT AS pos, unnest(urls) AS url FROM d
