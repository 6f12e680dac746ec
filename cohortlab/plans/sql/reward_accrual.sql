WITH txns AS (
    SELECT DISTINCT transaction_id, user_id, transaction_ts,
           CAST(transaction_ts AS DATE) AS transaction_date, amount, lower(status) AS status
    FROM app_transactions
)
SELECT transaction_id AS reward_id, user_id, transaction_id,
       transaction_ts + INTERVAL 1 MINUTE AS reward_ts,
       CAST(floor(greatest(50, 10 * amount)) AS INTEGER) AS points,
       'earned' AS reward_type
FROM txns WHERE status = 'completed' AND amount IS NOT NULL
