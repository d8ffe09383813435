-- Production documents per source, MIME type and document type, with stored and text-extracted counts.
SELECT source_name, mime_type, document_type, count(*) AS docs,
       count(*) FILTER (WHERE blob_url IS NOT NULL AND blob_url <> '' AND NOT contains(blob_url, 'srm.buy.example.gov')) AS stored,
       count(*) FILTER (WHERE is_text_extracted) AS with_text
FROM notice_files_live GROUP BY source_name, mime_type, document_type
