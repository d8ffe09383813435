-- Each bid file joined to its bid's attachment at the position named by its leading number.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), l AS (
  SELECT BidID, list_filter(coalesce(Attachments, []), lambda x: x.Url IS NOT NULL AND x.Url <> '') AS atts FROM lb
), a AS (SELECT BidID AS bid_id, unnest(atts) AS att, generate_subscripts(atts, 1)::INT AS seq FROM l),
f AS (
  SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name
  FROM bid_files
), s AS (
  SELECT path, file_name, substr(folder, 7)::BIGINT AS bid_id,
         coalesce(try_cast(nullif(regexp_extract(file_name, '^(\d+)_', 1), '') AS INT), 0) AS seq
  FROM f WHERE regexp_full_match(folder, 'BidID_\d+') AND file_name <> 'details.json'
)
SELECT s.path, s.bid_id, s.seq,
       CASE WHEN a.bid_id IS NOT NULL THEN a.att.AttachmentID::VARCHAR
            ELSE 'seq_' || s.seq || '_' || s.bid_id || '_' || left(sha256(s.file_name), 8) END AS attachment_id,
       CASE WHEN a.bid_id IS NOT NULL THEN a.att.Description
            ELSE CASE WHEN regexp_matches(s.file_name, '.\.[^.]*$') THEN regexp_replace(s.file_name, '\.[^.]*$', '') ELSE s.file_name END
       END AS attachment_description,
       CASE WHEN a.bid_id IS NOT NULL THEN a.att.Url ELSE '' END AS source_url
FROM s LEFT JOIN a ON a.bid_id = s.bid_id AND a.seq = s.seq
