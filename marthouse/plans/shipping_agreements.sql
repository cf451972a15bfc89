-- Distinct vendor agreements parsed from 'id:number:rate:commission'.
SELECT DISTINCT
  TRY_CAST(string_split(vendor_agreement_description, ':')[1] AS BIGINT) AS agreement_id,
  string_split(vendor_agreement_description, ':')[2] AS agreement_number,
  TRY_CAST(string_split(vendor_agreement_description, ':')[3] AS DECIMAL(14,2)) AS agreement_rate,
  TRY_CAST(string_split(vendor_agreement_description, ':')[4] AS DECIMAL(14,2)) AS agreement_commission
FROM shipping_log
