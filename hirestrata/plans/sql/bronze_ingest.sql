SELECT * EXCLUDE (run_id, searched, outcome) FROM ({{ingest_outcomes}}) WHERE outcome = 'loaded'
