WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
r AS (SELECT *, row_number() OVER () AS id FROM a WHERE area IS NOT NULL AND aqi_value IS NOT NULL),
b AS (SELECT area, avg(aqi_value) AS avg_aqi, regr_slope(aqi_value, d - DATE '2022-01-01') AS slope,
             count(*) FILTER (aqi_value >= 151) / count(*) AS unhealthy_share FROM r GROUP BY area HAVING count(*) >= 10),
m AS (SELECT area, month(d) AS peak_month, row_number() OVER (PARTITION BY area ORDER BY avg(aqi_value) DESC, month(d)) AS k
      FROM r WHERE d IS NOT NULL GROUP BY area, month(d)),
e AS (SELECT DISTINCT id, area, upper(trim(unnest(string_split(prominent_pollutants, ',')))) AS pollutant FROM r WHERE aqi_value >= 151),
p AS (SELECT area, pollutant, row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, pollutant) AS k
      FROM e WHERE pollutant <> '' GROUP BY area, pollutant)
SELECT area, avg_aqi, slope, unhealthy_share, peak_month, filter_pollutants
FROM b LEFT JOIN (SELECT * FROM m WHERE k = 1) USING (area)
LEFT JOIN (SELECT area, string_agg(pollutant, ',' ORDER BY k) AS filter_pollutants FROM p WHERE k <= 2 GROUP BY area) USING (area)
