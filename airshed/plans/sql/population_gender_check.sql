WITH g AS (SELECT state, year, sum(CASE WHEN gender = 'Male' THEN value END) AS male,
       sum(CASE WHEN gender = 'Female' THEN value END) AS female, sum(CASE WHEN gender = 'Total' THEN value END) AS total
FROM population_projection GROUP BY state, year)
SELECT state, year, male, female, total, CASE WHEN male <> 0 THEN female / male * 1000 END AS females_per_1000_males,
       total - (male + female) AS total_gap FROM g
