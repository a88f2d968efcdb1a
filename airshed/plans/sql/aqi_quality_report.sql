WITH a AS (SELECT *, CASE WHEN regexp_full_match(trim(date, ' 	
'), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(trim(date, ' 	
'), '%d-%m-%Y')::DATE WHEN regexp_full_match(trim(date, ' 	
'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(date, ' 	
'), '%Y-%m-%d')::DATE END AS d FROM aqi),
f AS (SELECT
  count(CASE WHEN date IS NULL THEN 1 END) AS null_date,
  count(CASE WHEN date IS NOT NULL AND d IS NULL THEN 1 END) AS bad_date,
  count(CASE WHEN state IS NULL OR trim(state) = '' THEN 1 END) AS null_state,
  count(CASE WHEN area IS NULL OR trim(area) = '' THEN 1 END) AS null_area,
  count(CASE WHEN aqi_value IS NULL THEN 1 END) AS null_value,
  count(CASE WHEN aqi_value < 0 OR aqi_value > 500 THEN 1 END) AS out_of_scale,
  count(CASE WHEN air_quality_status IS NOT NULL AND air_quality_status NOT IN ('Good', 'Satisfactory', 'Moderate', 'Poor', 'Very Poor', 'Severe') THEN 1 END) AS status_variant,
  count(CASE WHEN aqi_value IS NOT NULL AND air_quality_status IS NOT NULL AND lower(trim(air_quality_status)) <> lower(CASE WHEN aqi_value <= 50 THEN 'Good' WHEN aqi_value <= 100 THEN 'Satisfactory' WHEN aqi_value <= 200 THEN 'Moderate' WHEN aqi_value <= 300 THEN 'Poor' WHEN aqi_value <= 400 THEN 'Very Poor' ELSE 'Severe' END) THEN 1 END) AS status_mismatch,
  count(CASE WHEN timezone('UTC', received_at)::DATE - d > 2 THEN 1 END) AS late FROM a),
rep AS (SELECT (SELECT count(*) FROM aqi) - (SELECT count(*) FROM (SELECT DISTINCT * FROM aqi)) AS exact_repeat)
SELECT issue, rows::BIGINT AS rows FROM (
  SELECT 'null_date' AS issue, null_date AS rows FROM f UNION ALL SELECT 'bad_date', bad_date FROM f
  UNION ALL SELECT 'null_state', null_state FROM f UNION ALL SELECT 'null_area', null_area FROM f
  UNION ALL SELECT 'null_value', null_value FROM f UNION ALL SELECT 'out_of_scale', out_of_scale FROM f
  UNION ALL SELECT 'status_variant', status_variant FROM f UNION ALL SELECT 'status_mismatch', status_mismatch FROM f
  UNION ALL SELECT 'exact_repeat', exact_repeat FROM rep UNION ALL SELECT 'late', late FROM f)
