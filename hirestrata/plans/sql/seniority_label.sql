-- The built-in seniority level of title_clean.
CASE
    WHEN regexp_matches(title_clean, 'vp|vice president|chief|cto|cio') THEN 'Executive'
    WHEN regexp_matches(title_clean, 'director|head of') THEN 'Director'
    WHEN regexp_matches(title_clean, 'senior|sr\.|lead|principal|staff') THEN 'Senior'
    WHEN regexp_matches(title_clean, 'junior|jr\.|associate|entry') THEN 'Junior'
    WHEN regexp_matches(title_clean, 'manager') THEN 'Manager'
    ELSE 'Mid'
END
