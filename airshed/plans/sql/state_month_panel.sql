WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi), i AS (SELECT *, CASE WHEN regexp_full_match(trim(outbreak_starting_date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(outbreak_starting_date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(outbreak_starting_date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(outbreak_starting_date, ' 	
'), '%Y-%m-%d')::DATE END AS sd, CASE WHEN regexp_full_match(trim(reporting_date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(reporting_date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(reporting_date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(reporting_date, ' 	
'), '%Y-%m-%d')::DATE END AS rd FROM idsp),
ix AS (SELECT state, year(d) AS year, month(d) AS month, avg(aqi_value) AS avg_aqi, count(*) AS readings,
              count(CASE WHEN aqi_value > 200 THEN 1 END) AS spikes FROM a
       WHERE aqi_value IS NOT NULL AND d IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2, 3),
h AS (SELECT state, year(sd) AS year, month(sd) AS month, sum(cases) AS health_events FROM i
      WHERE disease_illness_name IN ('Chickenpox', 'Fever with Rash', 'Measles', 'Acute Diarrheal Disease') AND sd IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT state, year, month, sum(value) AS reg FROM vahan GROUP BY 1, 2, 3),
g AS (SELECT *, lag(reg) OVER (PARTITION BY state ORDER BY year, month) AS p FROM r),
v AS (SELECT state, year, month, reg, CASE WHEN p <> 0 THEN (reg - p)::DOUBLE / p END AS growth FROM g),
k AS (SELECT state, year, month FROM ix UNION SELECT state, year, month FROM h UNION SELECT state, year, month FROM v)
SELECT k.state, k.year::INTEGER AS year, k.month::INTEGER AS month, ix.avg_aqi, ix.readings::BIGINT AS readings, ix.spikes::BIGINT AS spikes,
       h.health_events::BIGINT AS health_events, v.reg::BIGINT AS registrations, v.growth
FROM k LEFT JOIN ix USING (state, year, month) LEFT JOIN h USING (state, year, month) LEFT JOIN v USING (state, year, month)
