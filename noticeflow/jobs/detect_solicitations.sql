-- Whether each extracted text reads as a solicitation.
SELECT path,
       coalesce(regexp_matches(lower(text),
         'request\s+for\s+proposal|\brfp\b|request\s+for\s+quotation|\brfq\b|invitation\s+for\s+bids|\bifb\b|solicitation|procurement\s+opportunity|bid\s+opportunity'),
         false)
       AND regexp_replace(coalesce(text, ''), '^\s+|\s+$', '', 'g') <> '' AS is_rfp
FROM file_texts
