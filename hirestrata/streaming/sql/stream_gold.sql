{{gold_company_tech_mix}}
