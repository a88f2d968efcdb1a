WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
i AS (SELECT *, CASE WHEN regexp_full_match(trim(outbreak_starting_date), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(outbreak_starting_date), '%d-%m-%Y')::DATE
                     WHEN regexp_full_match(trim(outbreak_starting_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(outbreak_starting_date), '%Y-%m-%d')::DATE END AS sd FROM idsp),
air AS (SELECT state, d, avg(aqi_value) AS v FROM a WHERE state IS NOT NULL AND d IS NOT NULL AND aqi_value IS NOT NULL GROUP BY state, d),
o AS (SELECT DISTINCT outbreak_id, state, disease_illness_name AS disease, sd FROM i
      WHERE outbreak_id IS NOT NULL AND state IS NOT NULL AND sd IS NOT NULL),
g AS (SELECT disease, lag_days::INTEGER AS lag_days
      FROM (VALUES ('Chickenpox'), ('Fever with Rash'), ('Measles'), ('Acute Diarrheal Disease')) AS x(disease), range(15) AS r(lag_days)),
m AS (SELECT disease, lag_days, any_value(c.v) AS v, any_value(c.v) - avg(k.v) AS gap
      FROM g JOIN o USING (disease) JOIN air AS c ON c.state = o.state AND c.d = o.sd - lag_days
      JOIN air AS k ON k.state = c.state AND date_trunc('month', k.d) = date_trunc('month', c.d) AND dayofweek(k.d) = dayofweek(c.d) AND k.d <> c.d
      GROUP BY disease, lag_days, o.outbreak_id, o.state, o.sd)
SELECT disease, lag_days, count(m.v) AS outbreaks, avg(m.v) AS case_aqi, avg(gap) AS excess, stddev_samp(gap) / sqrt(count(m.v)) AS std_error
FROM g LEFT JOIN m USING (disease, lag_days) GROUP BY disease, lag_days
