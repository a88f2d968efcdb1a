WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
c AS (SELECT state, prominent_pollutants AS l, count(*) AS n FROM a
      WHERE state IN ('Andhra Pradesh', 'Telangana', 'Karnataka', 'Kerala', 'Tamil Nadu') AND d IS NOT NULL AND year(d) >= 2022 GROUP BY state, prominent_pollutants),
rk AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY n DESC, l ASC NULLS FIRST) AS rd,
                 row_number() OVER (PARTITION BY state ORDER BY n ASC, l ASC NULLS FIRST) AS ra FROM c)
SELECT state,
       nullif(string_agg(CASE WHEN rd <= 2 THEN l END, ',' ORDER BY rd), '') AS top_2_pollutants,
       nullif(string_agg(CASE WHEN ra <= 2 THEN l END, ',' ORDER BY ra), '') AS bottom_2_pollutants
FROM rk GROUP BY state
