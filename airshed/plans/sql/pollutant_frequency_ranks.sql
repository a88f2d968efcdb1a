WITH c AS (SELECT state, prominent_pollutants, count(*) AS n FROM aqi GROUP BY state, prominent_pollutants)
SELECT state, prominent_pollutants, n::BIGINT AS row_count,
       row_number() OVER (PARTITION BY state ORDER BY n DESC, prominent_pollutants ASC NULLS FIRST)::INTEGER AS rank_desc,
       row_number() OVER (PARTITION BY state ORDER BY n ASC, prominent_pollutants ASC NULLS FIRST)::INTEGER AS rank_asc FROM c
