WITH c AS (SELECT state, count(DISTINCT area) AS n FROM aqi GROUP BY state)
SELECT state, n::BIGINT AS distinct_areas, row_number() OVER (ORDER BY n DESC, state ASC NULLS FIRST)::INTEGER AS coverage_rank
FROM c ORDER BY n DESC, state ASC NULLS FIRST LIMIT 10
