-- Every payload normalised: renamed ids, converted advertise date, detail URL and array sizes.
WITH c AS (
  SELECT *, list_filter(coalesce(Attachments, []), lambda a: a.Url IS NOT NULL AND a.Url <> '') AS atts
  FROM portal_bids
)
SELECT BidID AS bid_id, BidNumber AS smart_number, BidType AS rfx_type,
       CASE WHEN AdvertiseDate IS NULL OR AdvertiseDate = '' THEN NULL
            WHEN regexp_matches(AdvertiseDate, '/Date\((\d+)([+-]\d+)?\)/')
              THEN strftime(epoch_ms(regexp_extract(AdvertiseDate, '/Date\((\d+)([+-]\d+)?\)/', 1)::BIGINT),
                            '%Y-%m-%d %H:%M') || ' UTC'
            ELSE AdvertiseDate END AS advertised_date,
       'https://bids.statefin.example.gov/Bid/Details/' || BidID || '?AppId=1' AS detail_url,
       len(atts)::INT AS n_attachments,
       atts[1].AttachmentID AS first_attachment_id,
       len(coalesce(Items, []))::INT AS n_items,
       len(coalesce(AwdVendor, []))::INT AS n_awards,
       fetched_at
FROM c
