-- Bid ids of every listing response in listed order: the first truthy id key, kept when a whole number.
WITH p AS (SELECT listing_id, payload::JSON AS j FROM listing_pages WHERE json_valid(payload)),
r AS (
  SELECT listing_id,
         CASE WHEN json_type(j, '$.aaData') = 'ARRAY' AND json_array_length(j, '$.aaData') > 0
              THEN json_extract(j, '$.aaData[*]')
              WHEN json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data[*]')
              ELSE [] END AS rows
  FROM p
), e AS (
  SELECT listing_id, (generate_subscripts(rows, 1) - 1)::INT AS pos, unnest(rows) AS row FROM r
), k AS (
  SELECT listing_id, pos,
         list_filter([json_extract(row, '$."BidID"'), json_extract(row, '$."bidID"'), json_extract(row, '$."Id"'),
                      json_extract(row, '$."id"')],
           lambda v: CASE WHEN v IS NULL THEN false
                          WHEN json_type(v) = 'NULL' THEN false
                          WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' <> ''
                          WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::VARCHAR::DOUBLE <> 0
                          WHEN json_type(v) = 'BOOLEAN' THEN v::VARCHAR = 'true'
                          WHEN json_type(v) = 'ARRAY' THEN json_array_length(v) > 0
                          WHEN json_type(v) = 'OBJECT' THEN v::VARCHAR <> '{}'
                          ELSE true END)[1] AS v
  FROM e
)
SELECT listing_id, pos,
       CASE json_type(v)
            WHEN 'BIGINT' THEN v::VARCHAR::BIGINT
            WHEN 'UBIGINT' THEN try_cast(v::VARCHAR AS BIGINT)
            WHEN 'DOUBLE' THEN CASE WHEN v::VARCHAR::DOUBLE = floor(v::VARCHAR::DOUBLE) THEN try_cast(v::VARCHAR::DOUBLE AS BIGINT) END
            WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(v ->> '$', '\s*[+-]?\d+\s*') THEN try_cast(trim(v ->> '$') AS BIGINT) END
       END AS bid_id
FROM k WHERE bid_id IS NOT NULL
