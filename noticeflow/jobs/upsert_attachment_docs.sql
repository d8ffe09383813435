-- Staged documents after upserting attachment rows on (notice id, attachment id); the last batch row wins.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), l AS (
  SELECT BidID, list_filter(coalesce(Attachments, []), lambda x: x.Url IS NOT NULL AND x.Url <> '') AS atts FROM lb
), a AS (SELECT BidID, unnest(atts) AS att, generate_subscripts(atts, 1) AS pos FROM l),
b0 AS (
  SELECT BidID, pos, BidID::VARCHAR AS notice_id, att.AttachmentID::VARCHAR AS attachment_id, att.Url AS source_url,
         CASE WHEN att.Description IS NULL OR att.Description = '' THEN 'attachment_' || att.AttachmentID
              ELSE left(att.Description, 255) END AS file_name,
         CASE WHEN contains(upper(att.Description), 'INFORMAL') THEN 'RFQ_Informal'
              WHEN contains(upper(att.Description), 'RFP') THEN 'Request_for_Proposal'
              WHEN contains(upper(att.Description), 'INVITATION') THEN 'Invitation_for_Bid'
              WHEN contains(upper(att.Description), 'RFQ') THEN 'RFQ_Formal' END AS document_type
  FROM a
), b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY notice_id, attachment_id ORDER BY BidID DESC, pos DESC) AS rn
                 FROM b0) WHERE rn = 1
)
SELECT coalesce(t.notice_id, b.notice_id) AS notice_id, coalesce(t.attachment_id, b.attachment_id) AS attachment_id,
       CASE WHEN b.notice_id IS NOT NULL THEN b.source_url ELSE t.blob_url END AS blob_url,
       CASE WHEN b.notice_id IS NOT NULL THEN b.file_name ELSE t.attachment_description END AS attachment_description,
       CASE WHEN b.notice_id IS NOT NULL AND t.notice_id IS NOT NULL THEN coalesce(b.document_type, t.document_type)
            WHEN b.notice_id IS NOT NULL THEN b.document_type ELSE t.document_type END AS document_type,
       CASE WHEN b.notice_id IS NOT NULL THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' ELSE t.updated_at END AS updated_at
FROM notice_files_staging t FULL OUTER JOIN b ON t.notice_id = b.notice_id AND t.attachment_id = b.attachment_id
