SELECT year, 'state_class_fuel' AS level, state, vehicle_class, fuel, sum(value)::BIGINT AS registrations FROM vahan GROUP BY year, state, vehicle_class, fuel
UNION ALL SELECT year, 'state_class', state, vehicle_class, NULL, sum(value)::BIGINT FROM vahan GROUP BY year, state, vehicle_class
UNION ALL SELECT year, 'state', state, NULL, NULL, sum(value)::BIGINT FROM vahan GROUP BY year, state
UNION ALL SELECT year, 'total', NULL, NULL, NULL, sum(value)::BIGINT FROM vahan GROUP BY year
