-- Minimum, maximum and count of notice ids, the next id and whether ids are dense.
SELECT min(id) AS min_id, max(id) AS max_id, count(*) AS n, coalesce(max(id), 0) + 1 AS next_id,
       count(*) = max(id) - min(id) + 1 AS dense
FROM notices_live
