SELECT 'aqi' AS table_name, count(*)::BIGINT AS total_rows FROM aqi UNION ALL SELECT 'idsp' AS table_name, count(*)::BIGINT AS total_rows FROM idsp UNION ALL SELECT 'vahan' AS table_name, count(*)::BIGINT AS total_rows FROM vahan UNION ALL SELECT 'population_projection' AS table_name, count(*)::BIGINT AS total_rows FROM population_projection
