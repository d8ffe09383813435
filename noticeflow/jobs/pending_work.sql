-- Planned attachment downloads not yet finished and not already collected with over 100 bytes.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), l AS (
  SELECT BidID, list_filter(coalesce(Attachments, []), lambda x: x.Url IS NOT NULL AND x.Url <> '') AS atts FROM lb
), a AS (SELECT BidID AS bid_id, unnest(atts) AS att, generate_subscripts(atts, 1)::INT AS seq FROM l),
e AS (SELECT *, lower(regexp_extract(split_part(att.Url, '?', 1), '\.([^./]*)$', 1)) AS ext FROM a),
p AS (
  SELECT bid_id, seq, att.Url AS url,
         printf('%03d', seq) || '_' ||
         CASE WHEN att.Description IS NULL OR att.Description = '' THEN 'attachment_' || printf('%03d', seq)
              ELSE left(regexp_replace(att.Description, '[<>:"/\\|?*]', '_', 'g'), 100) END ||
         CASE WHEN ext IN ('pdf', 'doc', 'docx', 'xls', 'xlsx', 'zip', 'txt') THEN '.' || ext ELSE '.pdf' END AS file_name,
         bid_id || ':' || att.Url AS key
  FROM e
)
SELECT bid_id, seq, url, file_name FROM p
WHERE key NOT IN (SELECT key FROM done_keys)
  AND 'file:/data/rfps/BidID_' || bid_id || '/' || file_name NOT IN (SELECT path FROM bid_files WHERE length > 100)
