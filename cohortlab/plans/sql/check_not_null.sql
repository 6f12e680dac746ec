SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM (
    SELECT 'app_users' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'signup_date' AS column_name, CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS null_rows FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'acquisition_channel' AS column_name, CAST(count(*) FILTER (WHERE acquisition_channel IS NULL) AS BIGINT) AS null_rows FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'platform' AS column_name, CAST(count(*) FILTER (WHERE platform IS NULL) AS BIGINT) AS null_rows FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'region' AS column_name, CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS null_rows FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'activated_7d' AS column_name, CAST(count(*) FILTER (WHERE activated_7d IS NULL) AS BIGINT) AS null_rows FROM app_users
    UNION ALL
    SELECT 'app_events' AS table_name, 'event_id' AS column_name, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS null_rows FROM app_events
    UNION ALL
    SELECT 'app_events' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows FROM app_events
    UNION ALL
    SELECT 'app_events' AS table_name, 'event_ts' AS column_name, CAST(count(*) FILTER (WHERE event_ts IS NULL) AS BIGINT) AS null_rows FROM app_events
    UNION ALL
    SELECT 'app_events' AS table_name, 'event_name' AS column_name, CAST(count(*) FILTER (WHERE event_name IS NULL) AS BIGINT) AS null_rows FROM app_events
    UNION ALL
    SELECT 'app_transactions' AS table_name, 'transaction_id' AS column_name, CAST(count(*) FILTER (WHERE transaction_id IS NULL) AS BIGINT) AS null_rows FROM app_transactions
    UNION ALL
    SELECT 'app_transactions' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows FROM app_transactions
    UNION ALL
    SELECT 'app_transactions' AS table_name, 'transaction_ts' AS column_name, CAST(count(*) FILTER (WHERE transaction_ts IS NULL) AS BIGINT) AS null_rows FROM app_transactions
    UNION ALL
    SELECT 'app_transactions' AS table_name, 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_rows FROM app_transactions
    UNION ALL
    SELECT 'app_transactions' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_rows FROM app_transactions
    UNION ALL
    SELECT 'reward_ledger' AS table_name, 'reward_id' AS column_name, CAST(count(*) FILTER (WHERE reward_id IS NULL) AS BIGINT) AS null_rows FROM reward_ledger
    UNION ALL
    SELECT 'reward_ledger' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows FROM reward_ledger
    UNION ALL
    SELECT 'reward_ledger' AS table_name, 'reward_ts' AS column_name, CAST(count(*) FILTER (WHERE reward_ts IS NULL) AS BIGINT) AS null_rows FROM reward_ledger
    UNION ALL
    SELECT 'reward_ledger' AS table_name, 'points' AS column_name, CAST(count(*) FILTER (WHERE points IS NULL) AS BIGINT) AS null_rows FROM reward_ledger
    UNION ALL
    SELECT 'reward_ledger' AS table_name, 'reward_type' AS column_name, CAST(count(*) FILTER (WHERE reward_type IS NULL) AS BIGINT) AS null_rows FROM reward_ledger
    UNION ALL
    SELECT 'campaigns' AS table_name, 'campaign_id' AS column_name, CAST(count(*) FILTER (WHERE campaign_id IS NULL) AS BIGINT) AS null_rows FROM campaigns
    UNION ALL
    SELECT 'campaigns' AS table_name, 'campaign_name' AS column_name, CAST(count(*) FILTER (WHERE campaign_name IS NULL) AS BIGINT) AS null_rows FROM campaigns
    UNION ALL
    SELECT 'campaigns' AS table_name, 'acquisition_channel' AS column_name, CAST(count(*) FILTER (WHERE acquisition_channel IS NULL) AS BIGINT) AS null_rows FROM campaigns
    UNION ALL
    SELECT 'campaigns' AS table_name, 'start_date' AS column_name, CAST(count(*) FILTER (WHERE start_date IS NULL) AS BIGINT) AS null_rows FROM campaigns
    UNION ALL
    SELECT 'campaigns' AS table_name, 'end_date' AS column_name, CAST(count(*) FILTER (WHERE end_date IS NULL) AS BIGINT) AS null_rows FROM campaigns
    UNION ALL
    SELECT 'experiment_assignments' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_rows FROM experiment_assignments
    UNION ALL
    SELECT 'experiment_assignments' AS table_name, 'experiment_id' AS column_name, CAST(count(*) FILTER (WHERE experiment_id IS NULL) AS BIGINT) AS null_rows FROM experiment_assignments
    UNION ALL
    SELECT 'experiment_assignments' AS table_name, 'variant' AS column_name, CAST(count(*) FILTER (WHERE variant IS NULL) AS BIGINT) AS null_rows FROM experiment_assignments
    UNION ALL
    SELECT 'experiment_assignments' AS table_name, 'assigned_at' AS column_name, CAST(count(*) FILTER (WHERE assigned_at IS NULL) AS BIGINT) AS null_rows FROM experiment_assignments
)
