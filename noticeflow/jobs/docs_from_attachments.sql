-- Document rows from the latest payload's attachment metadata, typed from the description.
WITH lb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY BidID ORDER BY fetched_at DESC, BidDescription DESC NULLS LAST,
                                 BidStatus DESC NULLS LAST) AS rn
    FROM portal_bids) WHERE rn = 1
), a AS (
  SELECT BidID AS bid_id,
         unnest(list_filter(coalesce(Attachments, []), lambda x: x.Url IS NOT NULL AND x.Url <> '')) AS att
  FROM lb
)
SELECT bid_id, att.AttachmentID::VARCHAR AS attachment_id,
       CASE WHEN att.Description IS NULL OR att.Description = '' THEN 'attachment_' || att.AttachmentID
            ELSE left(att.Description, 255) END AS file_name,
       CASE WHEN contains(upper(att.Description), 'INFORMAL') THEN 'RFQ_Informal'
            WHEN contains(upper(att.Description), 'RFP') THEN 'Request_for_Proposal'
            WHEN contains(upper(att.Description), 'INVITATION') THEN 'Invitation_for_Bid'
            WHEN contains(upper(att.Description), 'RFQ') THEN 'RFQ_Formal' END AS document_type,
       att.Url AS source_url
FROM a
