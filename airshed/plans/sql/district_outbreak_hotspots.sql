WITH i AS (SELECT *, CASE WHEN regexp_full_match(trim(outbreak_starting_date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(outbreak_starting_date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(outbreak_starting_date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(outbreak_starting_date, ' 	
'), '%Y-%m-%d')::DATE END AS sd, CASE WHEN regexp_full_match(trim(reporting_date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(reporting_date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(reporting_date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(reporting_date, ' 	
'), '%Y-%m-%d')::DATE END AS rd FROM idsp),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY outbreak_id ORDER BY rd DESC NULLS LAST, cases DESC NULLS LAST) AS rn FROM i) WHERE rn = 1)
SELECT state, district, count(*)::BIGINT AS outbreaks, coalesce(sum(cases), 0)::BIGINT AS cases FROM cur
WHERE district IS NOT NULL GROUP BY state, district
ORDER BY outbreaks DESC, cases DESC, state ASC NULLS FIRST, district ASC NULLS FIRST LIMIT 20
