WITH silver AS ({{silver_build}})
{{tech_mix}}
