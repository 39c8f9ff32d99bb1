-- Each distinct page with its state and the number of its results entries.
SELECT *, CASE WHEN page_state = 'good' THEN json_array_length(document, '$.results')::BIGINT ELSE 0 END AS entries
FROM (
    SELECT *,
        CASE
            WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_array_length(document, '$.results') > 0 THEN 'good'
            ELSE 'empty'
        END AS page_state
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_pages)
)
