-- Every HTTP(S) string value of an object field of each payload, with field name and origin.
WITH top AS (
  UNPIVOT (SELECT BidID, fetched_at, BidNumber, ObjectID, BidStatus, BidType, Agency, BidDescription,
                  MajorProcurementCategory, SubProcurementCategory, AdvertiseDate, SubmissionDate, OpeningDate,
                  BuyerName, BuyerEmail, BuyerPhone, BuyerFax, PDFUrl FROM portal_bids)
  ON BidNumber, ObjectID, BidStatus, BidType, Agency, BidDescription, MajorProcurementCategory,
     SubProcurementCategory, AdvertiseDate, SubmissionDate, OpeningDate, BuyerName, BuyerEmail, BuyerPhone,
     BuyerFax, PDFUrl
  INTO NAME field_name VALUE url
), att AS (SELECT BidID, fetched_at, unnest(Attachments) AS a FROM portal_bids),
itm AS (SELECT BidID, fetched_at, unnest(Items) AS i FROM portal_bids),
awd AS (SELECT BidID, fetched_at, unnest(AwdVendor) AS w FROM portal_bids),
allv AS (
  SELECT BidID, fetched_at, field_name, url FROM top
  UNION ALL SELECT BidID, fetched_at, 'Description', a.Description FROM att
  UNION ALL SELECT BidID, fetched_at, 'Url', a.Url FROM att
  UNION ALL SELECT BidID, fetched_at, 'CategoryNumber', i.CategoryNumber FROM itm
  UNION ALL SELECT BidID, fetched_at, 'CategoryDescription', i.CategoryDescription FROM itm
  UNION ALL SELECT BidID, fetched_at, 'VendorName', w.VendorName FROM awd
  UNION ALL SELECT BidID, fetched_at, 'VendorNumber', w.VendorNumber FROM awd
  UNION ALL SELECT BidID, fetched_at, 'AwardDate', w.AwardDate FROM awd
  UNION ALL SELECT BidID, fetched_at, 'FundingSource', w.FundingSource FROM awd
)
SELECT BidID, fetched_at, field_name, url, regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)', 1) AS origin
FROM allv WHERE starts_with(url, 'http://') OR starts_with(url, 'https://')
