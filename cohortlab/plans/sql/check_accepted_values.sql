SELECT 'app_users' AS table_name, 'acquisition_channel' AS column_name,
       acquisition_channel AS value, CAST(count(*) AS BIGINT) AS rows
FROM app_users
WHERE acquisition_channel IS NOT NULL
  AND acquisition_channel NOT IN ('organic', 'paid_social', 'paid_search', 'referral', 'partner')
GROUP BY acquisition_channel
UNION ALL
SELECT 'app_users', 'platform', platform, CAST(count(*) AS BIGINT)
FROM app_users WHERE platform IS NOT NULL AND platform NOT IN ('ios', 'android', 'web')
GROUP BY platform
UNION ALL
SELECT 'experiment_assignments', 'variant', variant, CAST(count(*) AS BIGINT)
FROM experiment_assignments WHERE variant IS NOT NULL AND variant NOT IN ('control', 'treatment')
GROUP BY variant
