WITH t AS (SELECT 'aqi' AS table_name, state FROM aqi UNION ALL SELECT 'idsp', state FROM idsp
           UNION ALL SELECT 'vahan', state FROM vahan UNION ALL SELECT 'population_projection', state FROM population_projection),
named AS (SELECT * FROM t WHERE trim(state) <> ''),
spellings AS (SELECT lower(trim(state)) AS key, trim(state) AS official_state, count(*) AS n FROM named GROUP BY ALL),
best AS (SELECT * FROM spellings QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, official_state) = 1)
SELECT table_name, state AS stored_state, official_state, count(*) AS row_count FROM named JOIN best ON key = lower(trim(state)) GROUP BY ALL
