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
x AS (SELECT state, year(sd) AS y, month(sd) AS m, sum(cases) AS x FROM i
      WHERE disease_illness_name IN ('Chickenpox', 'Fever with Rash', 'Measles', 'Acute Diarrheal Disease') AND sd IS NOT NULL GROUP BY state, year(sd), month(sd)),
yv AS (SELECT state, year(d) AS y, month(d) AS m, avg(aqi_value) AS v FROM a
      WHERE aqi_value IS NOT NULL AND d IS NOT NULL GROUP BY state, year(d), month(d)),
j AS (SELECT x.state, x.x, yv.v FROM x JOIN yv ON x.state = yv.state AND x.y = yv.y AND x.m = yv.m),
xs AS (SELECT state, y * 12 + m - 1 AS k, x FROM x WHERE x IS NOT NULL),
ys AS (SELECT state, y * 12 + m AS k, v FROM yv),
p AS (SELECT xs.state, xs.x, ys.v FROM xs JOIN ys ON xs.state = ys.state AND xs.k = ys.k)
SELECT state, count(*)::BIGINT AS pairs, covar_samp(x, v) / (stddev_samp(x) * stddev_samp(v)) AS correlation
FROM p GROUP BY state HAVING count(*) >= 3 AND stddev_samp(x) > 0 AND stddev_samp(v) > 0
