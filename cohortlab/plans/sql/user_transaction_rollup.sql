WITH txns AS (
    SELECT DISTINCT transaction_id, user_id, transaction_ts,
           CAST(transaction_ts AS DATE) AS transaction_date, amount, lower(status) AS status
    FROM app_transactions
),
tx_roll AS (
    SELECT user_id, min(transaction_ts) AS first_transaction_at,
           CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_transactions,
           CAST(sum(amount) FILTER (WHERE status = 'completed') AS DECIMAL(38, 2)) AS gross_transaction_value
    FROM txns GROUP BY user_id
)
SELECT * FROM tx_roll
