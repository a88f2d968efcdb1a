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
x AS (SELECT disease_illness_name, state, year(sd) AS y, month(sd) AS m, sum(cases) AS x FROM i
      WHERE disease_illness_name IS NOT NULL AND sd IS NOT NULL GROUP BY 1, 2, 3, 4),
yv AS (SELECT state, year(d) AS y, month(d) AS m, avg(aqi_value) AS v FROM a WHERE aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT x.disease_illness_name, x.x, yv.v FROM x JOIN yv ON x.state = yv.state AND x.y = yv.y AND x.m = yv.m WHERE x.x IS NOT NULL)
SELECT disease_illness_name, count(*)::BIGINT AS state_months,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(v) > 0 THEN covar_samp(x, v) / (stddev_samp(x) * stddev_samp(v)) END AS correlation
FROM p GROUP BY disease_illness_name
