SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
    SELECT 'app_users' AS table_name, 'user_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failures FROM app_users
    UNION ALL
    SELECT 'app_users', 'user_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT user_id FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'app_users' AS table_name, 'signup_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS failures FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'acquisition_channel' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE acquisition_channel IS NULL) AS BIGINT) AS failures FROM app_users
    UNION ALL
    SELECT 'app_users', 'acquisition_channel', 'accepted_values', CAST(count(DISTINCT acquisition_channel) AS BIGINT) FROM app_users WHERE acquisition_channel IS NOT NULL AND acquisition_channel NOT IN ('organic', 'paid_social', 'paid_search', 'referral', 'partner')
    UNION ALL
    SELECT 'app_users', 'platform', 'accepted_values', CAST(count(DISTINCT platform) AS BIGINT) FROM app_users WHERE platform IS NOT NULL AND platform NOT IN ('ios', 'android', 'web')
    UNION ALL
    SELECT 'app_events' AS table_name, 'event_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS failures FROM app_events
    UNION ALL
    SELECT 'app_events', 'event_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT event_id FROM app_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'app_events' AS table_name, 'user_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failures FROM app_events
    UNION ALL
    SELECT 'app_events', 'user_id', 'relationships', CAST(count(*) AS BIGINT) FROM app_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
    UNION ALL
    SELECT 'app_transactions' AS table_name, 'transaction_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS failures FROM app_transactions
    UNION ALL
    SELECT 'app_transactions', 'transaction_id', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT transaction_id FROM app_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'app_transactions' AS table_name, 'user_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failures FROM app_transactions
    UNION ALL
    SELECT 'experiment_assignments', 'variant', 'accepted_values', CAST(count(DISTINCT variant) AS BIGINT) FROM experiment_assignments WHERE variant IS NOT NULL AND variant NOT IN ('control', 'treatment')
)
