-- Every column that a promotion may change, before and after; a NULL staged value changes nothing.
SELECT n.global_notice_id, c.column_name, c.old_value, c.new_value
FROM notices_live n JOIN notices_staging s USING (global_notice_id), LATERAL (VALUES
  ('notice_id', n.notice_id, s.notice_id),
  ('source_bid_id', n.source_bid_id::VARCHAR, s.source_bid_id::VARCHAR),
  ('title', n.title, s.title),
  ('description_text', n.description_text, s.description_text),
  ('notice_type', n.notice_type, s.notice_type),
  ('notice_base_type', n.notice_base_type, s.notice_base_type),
  ('source_url', n.source_url, s.source_url),
  ('ui_link', n.ui_link, s.ui_link),
  ('base_source_url', n.base_source_url, s.base_source_url),
  ('state_code', n.state_code, s.state_code),
  ('source_name', n.source_name, s.source_name),
  ('solicitation_number', n.solicitation_number, s.solicitation_number),
  ('smart_number', n.smart_number, s.smart_number),
  ('lifecycle_stage', n.lifecycle_stage, s.lifecycle_stage),
  ('rfx_status', n.rfx_status, s.rfx_status),
  ('bid_status', n.bid_status, s.bid_status),
  ('agency', n.agency, s.agency),
  ('contact_name', n.contact_name, s.contact_name),
  ('contact_email', n.contact_email, s.contact_email),
  ('contact_phone', n.contact_phone, s.contact_phone),
  ('contact_fax', n.contact_fax, s.contact_fax),
  ('rfx_number', n.rfx_number, s.rfx_number),
  ('rfx_type', n.rfx_type, s.rfx_type),
  ('pdf_url', n.pdf_url, s.pdf_url),
  ('active', n.active::VARCHAR, s.active::VARCHAR),
  ('posted_date', n.posted_date::VARCHAR, s.posted_date::VARCHAR),
  ('response_deadline', n.response_deadline::VARCHAR, s.response_deadline::VARCHAR),
  ('bid_opening_date', n.bid_opening_date::VARCHAR, s.bid_opening_date::VARCHAR),
  ('advertised_datetime', strftime(n.advertised_datetime, '%Y-%m-%d %H:%M:%S.%f'), strftime(s.advertised_datetime, '%Y-%m-%d %H:%M:%S.%f')),
  ('submission_datetime', strftime(n.submission_datetime, '%Y-%m-%d %H:%M:%S.%f'), strftime(s.submission_datetime, '%Y-%m-%d %H:%M:%S.%f')),
  ('opening_datetime', strftime(n.opening_datetime, '%Y-%m-%d %H:%M:%S.%f'), strftime(s.opening_datetime, '%Y-%m-%d %H:%M:%S.%f')),
  ('is_deleted', n.is_deleted::VARCHAR, s.is_deleted::VARCHAR)
) c(column_name, old_value, new_value)
WHERE c.new_value IS NOT NULL AND c.new_value IS DISTINCT FROM c.old_value
