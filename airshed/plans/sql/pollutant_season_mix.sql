WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
s AS (SELECT CASE WHEN month(d) IN (12, 1, 2) THEN 'winter' WHEN month(d) IN (3, 4, 5) THEN 'summer'
                  WHEN month(d) IN (6, 7, 8, 9) THEN 'monsoon' ELSE 'post_monsoon' END AS season, prominent_pollutants
      FROM a WHERE d IS NOT NULL),
c AS (SELECT season, prominent_pollutants, count(*) AS readings FROM s GROUP BY season, prominent_pollutants)
SELECT season, prominent_pollutants, readings::BIGINT AS readings, readings / sum(readings) OVER (PARTITION BY season) AS share FROM c
