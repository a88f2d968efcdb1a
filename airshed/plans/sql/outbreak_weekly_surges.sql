WITH r AS (SELECT lower(trim(state)) AS state, lower(trim(disease_illness_name)) AS disease, outbreak_id, year, week,
                  date_trunc('week', make_date(year, 1, 4))::DATE + 7 * (week - 1) AS monday FROM idsp),
new AS (SELECT state, disease, outbreak_id, min(monday) AS monday FROM r WHERE state <> '' AND disease <> '' GROUP BY ALL),
weekly AS (SELECT state, disease, monday, count(*) AS n FROM new GROUP BY ALL),
b AS (SELECT w.state, w.disease, w.monday, w.n, coalesce(sum(p.n), 0) / 8 AS mean FROM weekly w
      LEFT JOIN weekly p ON p.state = w.state AND p.disease = w.disease AND p.monday BETWEEN w.monday - 56 AND w.monday - 7 GROUP BY ALL),
c AS (SELECT *, CASE WHEN monday - (SELECT min(monday) FROM r) >= 56 THEN mean END AS baseline FROM b)
SELECT state, disease, isoyear(monday)::INTEGER AS year, week(monday)::INTEGER AS week, n AS new_outbreaks, baseline,
       CASE WHEN baseline IS NOT NULL THEN n >= 3 AND n > 2 * baseline END AS surge FROM c
