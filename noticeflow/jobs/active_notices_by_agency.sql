-- Active notices per (agency, notice type) after merging all staged notices into production.
WITH s AS (SELECT global_notice_id, agency, notice_type, active FROM notices_staging),
p AS (SELECT global_notice_id, agency, notice_type, active FROM notices_live),
m AS (
  SELECT coalesce(s.agency, p.agency) AS agency, coalesce(s.notice_type, p.notice_type) AS notice_type,
         coalesce(s.active, p.active) AS active
  FROM p FULL OUTER JOIN s ON s.global_notice_id = p.global_notice_id
)
SELECT agency, notice_type, count(*) AS active_notices FROM m WHERE active GROUP BY agency, notice_type
