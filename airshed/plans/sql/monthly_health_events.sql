WITH i AS (SELECT *, CASE WHEN regexp_full_match(trim(outbreak_starting_date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(outbreak_starting_date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(outbreak_starting_date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(outbreak_starting_date, ' 	
'), '%Y-%m-%d')::DATE END AS sd, CASE WHEN regexp_full_match(trim(reporting_date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(reporting_date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(reporting_date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(reporting_date, ' 	
'), '%Y-%m-%d')::DATE END AS rd FROM idsp)
SELECT state, year(sd)::INTEGER AS year, month(sd)::INTEGER AS month, sum(cases)::BIGINT AS health_events, count(*)::BIGINT AS reports
FROM i WHERE disease_illness_name IN ('Chickenpox', 'Fever with Rash', 'Measles', 'Acute Diarrheal Disease') AND sd IS NOT NULL GROUP BY state, year(sd), month(sd)
