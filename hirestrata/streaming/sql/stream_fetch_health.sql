SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS interval_start, count(*) AS responses,
    count(*) FILTER (page_state = 'failed') AS failed_pages,
    count(*) FILTER (page_state = 'malformed') AS malformed_pages,
    count(*) FILTER (page_state = 'empty') AS empty_pages,
    count(*) FILTER (page_state = 'good') AS good_pages,
    sum(entries)::BIGINT AS postings
FROM ({{page_states}})
GROUP BY ALL
