SELECT 'app_events' AS child_table, 'user_id' AS child_column, CAST(user_id AS BIGINT) AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM app_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'app_transactions' AS child_table, 'user_id' AS child_column, CAST(user_id AS BIGINT) AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM app_transactions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'reward_ledger' AS child_table, 'user_id' AS child_column, CAST(user_id AS BIGINT) AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM reward_ledger WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'experiment_assignments' AS child_table, 'user_id' AS child_column, CAST(user_id AS BIGINT) AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM experiment_assignments WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'reward_ledger' AS child_table, 'transaction_id' AS child_column, CAST(transaction_id AS BIGINT) AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM reward_ledger WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM app_transactions WHERE transaction_id IS NOT NULL)
GROUP BY transaction_id
