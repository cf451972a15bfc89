-- Transaction staging keys held by more than one row.
SELECT operation_id, transaction_dt, count(*) AS row_count FROM transactions
GROUP BY operation_id, transaction_dt HAVING count(*) > 1
