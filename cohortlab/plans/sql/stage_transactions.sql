WITH txns AS (
    SELECT DISTINCT transaction_id, user_id, transaction_ts,
           CAST(transaction_ts AS DATE) AS transaction_date, amount, lower(status) AS status
    FROM app_transactions
)
SELECT transaction_id, user_id, transaction_ts, transaction_date, amount, status FROM txns
