SELECT 'app_transactions' AS table_name, transaction_id AS row_id,
       'amount_non_negative' AS check_name, CAST(amount AS DECIMAL(12, 2)) AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM app_transactions WHERE amount < 0
GROUP BY transaction_id, user_id, transaction_ts, amount, status
UNION ALL
SELECT 'reward_ledger', reward_id, 'points_non_negative', CAST(points AS DECIMAL(12, 2)), CAST(count(*) AS BIGINT)
FROM reward_ledger WHERE points < 0
GROUP BY reward_id, user_id, transaction_id, reward_ts, points, reward_type
