SELECT (row_number() OVER (ORDER BY other_postings DESC, word))::INT AS word_rank, *,
    other_postings / all_postings AS other_share
FROM (
    SELECT word, count(*) FILTER (capability_domain = 'other') AS other_postings, count(*) AS all_postings
    FROM (
        SELECT capability_domain, unnest(list_distinct(regexp_extract_all(title_clean, '[\pL\p{Nd}]+'))) AS word
        FROM ({{silver_build}})
    )
    GROUP BY word
)
WHERE other_postings > 0
QUALIFY word_rank <= 50
