SELECT state, year, sum(value) * 1000 AS population, count(*)::BIGINT AS snapshot_rows
FROM population_projection WHERE gender = 'Total' GROUP BY state, year
