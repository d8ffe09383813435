-- Active notices whose response deadline is before 2026-07-01, with days overdue.
SELECT global_notice_id, source_name, response_deadline,
       (DATE '2026-07-01' - response_deadline)::INT AS days_overdue
FROM notices_live WHERE active AND response_deadline < DATE '2026-07-01'
