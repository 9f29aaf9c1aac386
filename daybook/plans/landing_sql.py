"""Reference SQL (DuckDB dialect) for landing-file discovery, used to test the Spark job."""

from daybook.sources.feeds import FEEDS

_PATTERNS = ",\n        ".join(f"('{spec.name}', '{spec.name_regex}')" for spec in FEEDS.values())

LANDING_FILE_DISCOVERY_SQL = f"""WITH newest AS (
    SELECT max(source_file) AS source_file FROM holiday_rows
),
holidays AS (
    SELECT CAST(try_strptime(h.holiday, '%m/%d/%y') AS DATE) AS holiday_date
    FROM holiday_rows h JOIN newest n ON h.source_file = n.source_file
    WHERE h.region_code IN ('USA', 'CAN') AND h.holiday_type = 'B'
    GROUP BY 1
    HAVING holiday_date IS NOT NULL AND count(DISTINCT h.region_code) = 2
),
specs AS (
    SELECT * FROM (VALUES
        {_PATTERNS}
    ) AS t(source_name, pattern)
),
files AS (
    SELECT path, length, modification_time, string_split(path, '/')[-1] AS file_name,
           nullif(regexp_extract(string_split(path, '/')[-1], '^.*_(\\d{{6}})\\d*\\.txt$', 1), '') AS digits
    FROM landing_files
),
dated AS (
    SELECT f.*, s.source_name, CAST(try_strptime('20' || f.digits, '%Y%m%d') AS DATE) AS file_date
    FROM files f JOIN specs s ON regexp_full_match(f.file_name, s.pattern)
),
candidates AS (
    SELECT DISTINCT file_date, CAST(unnest(generate_series(file_date - 31, file_date - 1, INTERVAL 1 DAY)) AS DATE) AS c
    FROM dated WHERE file_date IS NOT NULL
),
previous AS (
    SELECT file_date, max(c) AS p FROM candidates
    WHERE isodow(c) < 6 AND c NOT IN (SELECT holiday_date FROM holidays)
    GROUP BY file_date
)
SELECT d.path, d.source_name, d.file_name, d.length, d.modification_time, d.file_date,
       d.digits IS NOT NULL AND d.file_date IS NULL AS date_error,
       CASE WHEN d.file_date IS NOT NULL THEN coalesce(p.p, CAST(d.file_date - 1 AS DATE)) END AS data_as_of_date,
       d.file_name || '_' || CAST(d.length AS VARCHAR) || '_' ||
       CASE WHEN epoch_us(d.modification_time) % 1000000 = 0
            THEN CAST(epoch_us(d.modification_time) // 1000000 AS VARCHAR)
            ELSE CAST(epoch_us(d.modification_time) // 1000000 AS VARCHAR) || '.' ||
                 rtrim(lpad(CAST(epoch_us(d.modification_time) % 1000000 AS VARCHAR), 6, '0'), '0')
       END AS raw_file_metadata_signature
FROM dated d LEFT JOIN previous p ON d.file_date = p.file_date"""

_OWN_HASHES = ",\n        ".join(f"('{spec.name}', '{spec.spec_hash()}')" for spec in FEEDS.values())

PENDING_FILES_SQL = f"""WITH discovered AS (
{LANDING_FILE_DISCOVERY_SQL}
),
current_hash AS (
    SELECT source_name, arg_max(spec_hash, loaded_at_utc) AS spec_hash FROM load_ledger GROUP BY source_name
),
own AS (
    SELECT * FROM (VALUES
        {_OWN_HASHES}
    ) AS t(source_name, own_hash)
),
hashes AS (
    SELECT o.source_name, coalesce(c.spec_hash, o.own_hash) AS spec_hash
    FROM own o LEFT JOIN current_hash c ON o.source_name = c.source_name
)
SELECT d.path, d.source_name, d.raw_file_metadata_signature, h.spec_hash,
       EXISTS (SELECT 1 FROM load_ledger l WHERE l.source_name = d.source_name AND l.raw_file_path = d.path)
           AS is_reload
FROM discovered d JOIN hashes h ON d.source_name = h.source_name
WHERE NOT EXISTS (
    SELECT 1 FROM load_ledger l
    WHERE l.source_name = d.source_name AND l.raw_file_metadata_signature = d.raw_file_metadata_signature
      AND l.spec_hash = h.spec_hash)"""
