-- Per production notice: documents, stored documents, documents with text, deleted documents.
SELECT n.global_notice_id,
       count(d.global_notice_id) AS docs,
       count(*) FILTER (WHERE d.blob_url IS NOT NULL AND d.blob_url <> '' AND NOT contains(d.blob_url, 'srm.buy.example.gov')) AS stored,
       count(*) FILTER (WHERE d.is_text_extracted) AS with_text,
       count(*) FILTER (WHERE d.is_deleted) AS deleted
FROM notices_live n LEFT JOIN notice_files_live d ON d.global_notice_id = n.global_notice_id
GROUP BY n.id, n.global_notice_id
