WITH t AS (SELECT state, year, sum(value) * 1000 AS population FROM population_projection WHERE gender = 'Total' GROUP BY state, year)
SELECT t.state, t.year, t.population, p.population AS prev_population,
       CASE WHEN p.population <> 0 THEN (t.population - p.population) / p.population * 100 END AS growth_pct
FROM t LEFT JOIN t p ON t.state = p.state AND p.year = t.year - 1
