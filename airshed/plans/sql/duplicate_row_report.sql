SELECT 'aqi' AS table_name, (SELECT count(*) FROM aqi)::BIGINT AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM aqi))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM aqi) - (SELECT count(*) FROM (SELECT DISTINCT * FROM aqi)))::BIGINT AS repeat_rows
UNION ALL SELECT 'idsp', (SELECT count(*) FROM idsp), (SELECT count(*) FROM (SELECT DISTINCT * FROM idsp)),
       (SELECT count(*) FROM idsp) - (SELECT count(*) FROM (SELECT DISTINCT * FROM idsp))
UNION ALL SELECT 'vahan', (SELECT count(*) FROM vahan), (SELECT count(*) FROM (SELECT DISTINCT * FROM vahan)),
       (SELECT count(*) FROM vahan) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vahan))
UNION ALL SELECT 'population_projection', (SELECT count(*) FROM population_projection), (SELECT count(*) FROM (SELECT DISTINCT * FROM population_projection)),
       (SELECT count(*) FROM population_projection) - (SELECT count(*) FROM (SELECT DISTINCT * FROM population_projection))
