-- Latest state rows of every shipment, all rows tied at the latest time kept.
SELECT id, shippingid, state, status, state_datetime FROM shipping_log
QUALIFY state_datetime = max(state_datetime) OVER (PARTITION BY shippingid)
