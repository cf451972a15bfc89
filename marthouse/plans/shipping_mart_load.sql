-- Shipping mart: one row per shipment with durations, delay flags, VAT and profit.
WITH f AS (
  SELECT shippingid AS shipping_id, max(vendorid) AS vendor_id, max(payment_amount) AS payment_amount,
         max(shipping_plan_datetime) AS plan_ts, max(shipping_country_base_rate) AS base_rate,
         max(vendor_agreement_description) AS agreement_text, max(shipping_transfer_description) AS transfer_text,
         max(shipping_transfer_rate) AS transfer_rate,
         min(CASE WHEN state = 'booked' THEN state_datetime END) AS start_ts,
         max(CASE WHEN state = 'recieved' THEN state_datetime END) AS end_ts,
         arg_max(status, (state_datetime, id)) AS status
  FROM shipping_log GROUP BY shippingid),
p AS (
  SELECT *, TRY_CAST(string_split(agreement_text, ':')[3] AS DECIMAL(14,2)) AS agreement_rate,
         TRY_CAST(string_split(agreement_text, ':')[4] AS DECIMAL(14,2)) AS commission,
         CASE WHEN end_ts > plan_ts THEN 1 ELSE 0 END AS is_delay
  FROM f)
SELECT shipping_id, vendor_id, string_split(transfer_text, ':')[1] AS transfer_type, payment_amount,
       CAST(trunc((epoch_us(end_ts) - epoch_us(start_ts)) / 86400000000) AS BIGINT) AS full_day_at_shipping,
       CAST(is_delay AS INTEGER) AS is_delay,
       CAST(CASE WHEN status = 'finished' THEN 1 ELSE 0 END AS INTEGER) AS is_shipping_finish,
       CAST(CASE WHEN is_delay = 1 THEN trunc((epoch_us(end_ts) - epoch_us(plan_ts)) / 86400000000) END AS BIGINT)
         AS delay_day_at_shipping,
       CAST(payment_amount * (base_rate + agreement_rate + transfer_rate) AS DECIMAL(24,5)) AS vat,
       CAST(payment_amount * commission AS DECIMAL(24,5)) AS profit
FROM p
