-- Every day of the transaction files' date range widened by 60 days, with weekend, holiday and
-- business-day flags and the previous business day (31-day look-back, else the day before).
WITH newest AS (
    SELECT max(source_file) AS source_file FROM holiday_rows
),
holidays AS (
    SELECT CAST(try_strptime(h.holiday, '%m/%d/%y') AS DATE) AS holiday_date
    FROM holiday_rows h JOIN newest n ON h.source_file = n.source_file
    WHERE h.region_code IN ('USA', 'CAN') AND h.holiday_type = 'B'
    GROUP BY 1
    HAVING holiday_date IS NOT NULL AND count(DISTINCT h.region_code) = 2
),
file_dates AS (
    SELECT CAST(try_strptime('20' || substr(string_split(__source_file, '_')[-1], 1, 6), '%Y%m%d') AS DATE) AS d
    FROM bronze_transactions
),
bounds AS (
    SELECT CAST(min(d) - INTERVAL 60 DAY AS DATE) AS lo, CAST(max(d) + INTERVAL 60 DAY AS DATE) AS hi FROM file_dates
),
days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
),
candidates AS (
    SELECT day, CAST(unnest(generate_series(day - 31, day - 1, INTERVAL 1 DAY)) AS DATE) AS candidate FROM days
),
previous AS (
    SELECT c.day, max(c.candidate) AS previous_business_day
    FROM candidates c
    WHERE isodow(c.candidate) < 6 AND c.candidate NOT IN (SELECT holiday_date FROM holidays)
    GROUP BY c.day
)
SELECT d.day,
       isodow(d.day) >= 6 AS is_weekend,
       d.day IN (SELECT holiday_date FROM holidays) AS is_holiday,
       isodow(d.day) < 6 AND d.day NOT IN (SELECT holiday_date FROM holidays) AS is_business_day,
       coalesce(p.previous_business_day, CAST(d.day - 1 AS DATE)) AS previous_business_day
FROM days d LEFT JOIN previous p ON p.day = d.day
