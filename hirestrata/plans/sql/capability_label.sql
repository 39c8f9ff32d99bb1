-- The built-in capability domain of title_clean.
CASE
    WHEN regexp_matches(title_clean, 'machine learning|ml engineer|ai|deep learning|etl|analytics|business intelligence|data') THEN 'data_ai'
    WHEN regexp_matches(title_clean, 'cloud|devops|site reliability|sre|infrastructure|platform') THEN 'cloud_infra'
    WHEN regexp_matches(title_clean, 'security|cyber|soc|threat|vulnerability|iam|pentests') THEN 'security'
    WHEN regexp_matches(title_clean, 'network|telecom|5g|csp|routing|switching|communications') THEN 'networking'
    WHEN regexp_matches(title_clean, 'sales|solutions architect|account|product owner| manager|business development|ventes') THEN 'gtm'
    WHEN regexp_matches(title_clean, 'engineer|developer|software|programmer|architect|qa|test|backend|frontend|technical|implementation|deployment|migration') THEN 'engineering'
    WHEN regexp_matches(title_clean, 'support|service delivery|field service|technician') THEN 'support_services'
    ELSE 'other'
END
