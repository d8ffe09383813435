-- Active production notices per response-deadline week (starting Monday) and agency.
SELECT date_trunc('week', response_deadline)::DATE AS week, agency, count(*) AS active_notices
FROM notices_live WHERE active GROUP BY 1, 2
