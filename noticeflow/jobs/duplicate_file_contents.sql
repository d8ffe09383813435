-- Files grouped by their whole content.
SELECT min(path) AS keep_path, count(*) AS copies, count(DISTINCT regexp_replace(path, '/[^/]*$', '')) AS folders,
       octet_length(content) AS size, (count(*) - 1) * octet_length(content) AS saved_bytes
FROM bid_files WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) > 1
