WITH stored AS ({{silver_build}}),
delivered AS (SELECT * FROM raw_job_postings UNION ALL BY NAME SELECT * FROM ({{bronze_ingest}})),
silver AS ({{silver_after_run}})
{{tech_mix}}
