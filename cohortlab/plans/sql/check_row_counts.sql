SELECT 'app_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_keys, count(*) > 0 AS passed FROM app_users
UNION ALL
SELECT 'app_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_keys, count(*) > 0 AS passed FROM app_events
UNION ALL
SELECT 'app_transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT transaction_id) AS BIGINT) AS distinct_keys, count(*) > 0 AS passed FROM app_transactions
UNION ALL
SELECT 'reward_ledger' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT reward_id) AS BIGINT) AS distinct_keys, count(*) > 0 AS passed FROM reward_ledger
UNION ALL
SELECT 'campaigns' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT campaign_id) AS BIGINT) AS distinct_keys, count(*) > 0 AS passed FROM campaigns
UNION ALL
SELECT 'experiment_assignments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT user_id, experiment_id FROM experiment_assignments WHERE user_id IS NOT NULL AND experiment_id IS NOT NULL)) AS BIGINT) AS distinct_keys, count(*) > 0 AS passed FROM experiment_assignments
