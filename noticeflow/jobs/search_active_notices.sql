-- BM25 of the three default words over each active notice's title and document texts.
WITH active_notices AS (SELECT id, global_notice_id, title FROM notices_live WHERE active AND NOT is_deleted),
texts AS (
  SELECT global_notice_id, title AS text FROM active_notices
  UNION ALL
  SELECT global_notice_id, extracted_text FROM notice_files_live WHERE is_deleted IS DISTINCT FROM true
), words AS (SELECT global_notice_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word FROM texts),
sized AS (
  SELECT a.id, global_notice_id, count(word) AS l FROM active_notices a LEFT JOIN words USING (global_notice_id) GROUP BY ALL
), hits AS (
  SELECT global_notice_id, word, count(*) AS f FROM words WHERE word IN ('bridge', 'inspection', 'insurance') GROUP BY ALL
), scored AS (
  SELECT s.id, global_notice_id, s.l, h.word, h.f, count(*) OVER (PARTITION BY h.word) AS n
  FROM sized s JOIN hits h USING (global_notice_id)
)
SELECT id, global_notice_id, count(*)::INT AS words_found,
       sum(ln(1 + (t.n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / t.mean))) AS score
FROM scored, (SELECT count(*) AS n_all, avg(l) AS mean FROM sized) t GROUP BY id, global_notice_id
