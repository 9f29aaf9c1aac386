-- Dates on which both the US and Canadian markets are fully closed, from the newest reference file.
WITH newest AS (
    SELECT max(source_file) AS source_file FROM holiday_rows
),
counted AS (
    SELECT CAST(try_strptime(h.holiday, '%m/%d/%y') AS DATE) AS holiday_date, h.region_code
    FROM holiday_rows h JOIN newest n ON h.source_file = n.source_file
    WHERE h.region_code IN ('USA', 'CAN') AND h.holiday_type = 'B'
)
SELECT holiday_date
FROM counted
WHERE holiday_date IS NOT NULL
GROUP BY holiday_date
HAVING count(DISTINCT region_code) = 2
