WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
pop AS (SELECT state, sum(value) * 1000 AS population FROM population_projection WHERE gender = 'Total' AND year = 2025 GROUP BY state),
veh AS (SELECT state, sum(value) AS total_vehicles FROM vahan WHERE TRUE AND year = 2025 GROUP BY state),
hd AS (SELECT state, year(d) AS year, count(DISTINCT d) AS days FROM a WHERE aqi_value > 150 AND d IS NOT NULL AND year(d) = 2025 GROUP BY state, year(d)),
j AS (SELECT veh.state, veh.total_vehicles, pop.population, coalesce(hd.days, 0) AS days
      FROM veh JOIN pop ON veh.state = pop.state
      LEFT JOIN hd ON veh.state = hd.state AND hd.year = 2025)
SELECT state, total_vehicles::BIGINT AS total_vehicles, population,
       round((CASE WHEN population <> 0 THEN total_vehicles / population END)::VARCHAR::DECIMAL(38,20), 4)::DOUBLE AS per_capita_vehicles,
       days * population / 1e6 AS aqi_burden, population / 4.5 AS households,
       round((CASE WHEN population <> 0 THEN total_vehicles / (population / 4.5) END)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE AS vehicles_per_hh
FROM j ORDER BY aqi_burden DESC NULLS LAST, state ASC LIMIT 10
