-- Delivery dates of the transaction, account and client files that the delivery calendar
-- (transaction file dates widened by 60 days) does not cover, with the tables carrying them.
WITH file_dates AS (
    SELECT 'bronze_transactions' AS feed, __source_file FROM bronze_transactions
    UNION ALL SELECT 'bronze_accounts', __source_file FROM bronze_accounts
    UNION ALL SELECT 'bronze_clients', __source_file FROM bronze_clients
),
dated AS (
    SELECT DISTINCT feed,
           CAST(try_strptime('20' || substr(string_split(__source_file, '_')[-1], 1, 6), '%Y%m%d') AS DATE) AS d
    FROM file_dates
),
bounds AS (
    SELECT CAST(min(d) - INTERVAL 60 DAY AS DATE) AS lo, CAST(max(d) + INTERVAL 60 DAY AS DATE) AS hi
    FROM dated WHERE feed = 'bronze_transactions'
)
SELECT d AS delivery_date, list_sort(list(DISTINCT feed)) AS feeds
FROM dated, bounds
WHERE d IS NOT NULL AND (d < lo OR d > hi)
GROUP BY d
