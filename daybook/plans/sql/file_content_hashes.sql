-- SHA-256 of every landing file's bytes and the smallest other path with the same digest.
WITH digests AS (
    SELECT path, length, sha256(content) AS sha256 FROM landing_files
)
SELECT a.path, a.length, a.sha256,
       (SELECT min(b.path) FROM digests b WHERE b.sha256 = a.sha256 AND b.path <> a.path) AS duplicate_of
FROM digests a
