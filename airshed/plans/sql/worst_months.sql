WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
cov AS (SELECT state, count(DISTINCT area) AS n FROM a GROUP BY state ORDER BY n DESC, state ASC NULLS FIRST LIMIT 10),
m AS (SELECT a.state, month(d) AS month, avg(aqi_value) AS v FROM a JOIN cov ON a.state = cov.state
      WHERE aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY a.state, month(d)),
p AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY v DESC, month ASC) AS rn FROM m)
SELECT month::INTEGER AS month, count(*)::BIGINT AS state_count FROM p WHERE rn = 1 GROUP BY month
