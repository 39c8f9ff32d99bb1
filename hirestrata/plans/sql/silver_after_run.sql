-- The Silver rows in stored, and those that an incremental run adds from the Bronze rows in delivered.
WITH incoming AS (
    SELECT * FROM delivered
    WHERE extracted_at > (SELECT coalesce(max(extracted_at), TIMESTAMP '2000-01-01') FROM stored)
)
SELECT 1 AS run_no, * FROM stored
UNION ALL BY NAME
SELECT 2 AS run_no, * FROM ({{refined}})
