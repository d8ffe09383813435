-- Production notices per source, ranked largest first (ties by name, NULL last).
WITH c AS (SELECT source_name, count(*) AS rows FROM notices_live GROUP BY source_name)
SELECT (row_number() OVER (ORDER BY rows DESC, source_name ASC NULLS LAST))::INT AS rank, source_name, rows FROM c
