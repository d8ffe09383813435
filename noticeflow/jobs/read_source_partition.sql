-- Production notices of State Finance Bids.
SELECT id, global_notice_id, source_name FROM notices_live WHERE source_name = 'State Finance Bids'
