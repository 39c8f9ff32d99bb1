-- The first fetch of each id in posting_batch, cleaned.
WITH uncleaned AS (
    SELECT * EXCLUDE (fetch_seq) REPLACE ({{created_in_utc}} AS created)
    FROM posting_batch
    QUALIFY fetch_seq = min(fetch_seq) OVER (PARTITION BY job_id)
)
{{without_nan}}
