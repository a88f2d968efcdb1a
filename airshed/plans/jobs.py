"""Runnable jobs: each reads a folder of raw tables and returns a result.

Every job has the signature ``job(spark, tables_dir) -> DataFrame`` where
``tables_dir`` holds ``aqi.parquet``, ``idsp.parquet``, ``vahan.parquet``
and ``population_projection.parquet``.  Jobs that keep state (ingest,
upserts, the report run) write under the folder that ``work_dir`` names.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from airshed.operators import current
from airshed.plans import analyses as A
from airshed.plans import explore as E
from airshed.plans import health_events, product, revisions, trends
from airshed.plans import reports as R
from airshed.sources import ingest, monthly, spellings
from airshed.sources.store import files_tag, publish, read_published, work_dir
from airshed.sources.tables import TABLES, load_tables, read_raw, table_path


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_raw(spark, table_path(tables_dir, name), name)


def _aqi(spark, d):
    return _t(spark, d, "aqi")


def _idsp(spark, d):
    return _t(spark, d, "idsp")


def _vahan(spark, d):
    return _t(spark, d, "vahan")


def _pop(spark, d):
    return _t(spark, d, "population_projection")


def run_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Stable output folder of a stateful job for one input folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "airshed", job, tag)


# ---------------------------------------------------------------- the ten analyses


def area_ranking_bottom(spark, tables_dir):
    return A.area_ranking(_aqi(spark, tables_dir), ascending=True)


def area_ranking_top(spark, tables_dir):
    return A.area_ranking(_aqi(spark, tables_dir), ascending=False)


def area_ranking_top_by_mean(spark, tables_dir):
    return A.area_ranking(_aqi(spark, tables_dir), by="mean", ascending=False)


def area_ranking_bottom_by_mean(spark, tables_dir):
    return A.area_ranking(_aqi(spark, tables_dir), by="mean", ascending=True)


def pollutant_extremes(spark, tables_dir):
    return A.pollutant_extremes(_aqi(spark, tables_dir))


def pollutant_extremes_all_years(spark, tables_dir):
    return A.pollutant_extremes(_aqi(spark, tables_dir), since_year=None)


def weekend_effect(spark, tables_dir):
    return A.weekend_effect(_aqi(spark, tables_dir))


def worst_months(spark, tables_dir):
    return A.worst_months(_aqi(spark, tables_dir))


def status_breakdown(spark, tables_dir):
    return A.status_breakdown(_aqi(spark, tables_dir))


def severity_map(spark, tables_dir):
    return A.severity_map(_aqi(spark, tables_dir))


def health_correlation(spark, tables_dir):
    return A.health_correlation(_aqi(spark, tables_dir), _idsp(spark, tables_dir))


def health_correlation_pearson(spark, tables_dir):
    return A.health_correlation(_aqi(spark, tables_dir), _idsp(spark, tables_dir), method="pearson")


def vehicle_growth_correlation(spark, tables_dir):
    return A.vehicle_growth_correlation(_aqi(spark, tables_dir), _vahan(spark, tables_dir))


def vehicle_growth_correlation_pearson(spark, tables_dir):
    return A.vehicle_growth_correlation(_aqi(spark, tables_dir), _vahan(spark, tables_dir), method="pearson")


def market_size(spark, tables_dir):
    return A.market_size(_aqi(spark, tables_dir), _vahan(spark, tables_dir), _pop(spark, tables_dir))


def market_size_all_states(spark, tables_dir):
    return A.market_size(_aqi(spark, tables_dir), _vahan(spark, tables_dir), _pop(spark, tables_dir), k=None)


def state_demand_score(spark, tables_dir):
    """States ranked by a combined score of exposure, health link and vehicles."""
    return A.state_demand_score(
        _aqi(spark, tables_dir), _idsp(spark, tables_dir), _vahan(spark, tables_dir), _pop(spark, tables_dir)
    )


def market_size_by_year(spark, tables_dir):
    return A.market_size_by_year(_aqi(spark, tables_dir), _vahan(spark, tables_dir), _pop(spark, tables_dir))


# ---------------------------------------------------------------- reports


def health_correlation_lagged(spark, tables_dir):
    return R.health_correlation_lagged(_aqi(spark, tables_dir), _idsp(spark, tables_dir))


def health_correlation_by_disease(spark, tables_dir):
    return R.health_correlation_by_disease(_aqi(spark, tables_dir), _idsp(spark, tables_dir))


def vehicle_growth_correlation_by_state(spark, tables_dir):
    return R.vehicle_growth_correlation_by_state(_aqi(spark, tables_dir), _vahan(spark, tables_dir))


def state_population_totals(spark, tables_dir):
    return R.state_population_totals(_pop(spark, tables_dir))


def population_yearly_growth(spark, tables_dir):
    return R.population_yearly_growth(_pop(spark, tables_dir))


def population_gender_check(spark, tables_dir):
    return R.population_gender_check(_pop(spark, tables_dir))


def state_high_aqi_days(spark, tables_dir):
    return R.state_high_aqi_days(_aqi(spark, tables_dir))


def weekend_effect_all_areas(spark, tables_dir):
    return R.weekend_effect_all_areas(_aqi(spark, tables_dir))


def status_breakdown_by_area(spark, tables_dir):
    return R.status_breakdown_by_area(_aqi(spark, tables_dir))


def status_consistency_check(spark, tables_dir):
    return R.status_consistency_check(_aqi(spark, tables_dir))


def aqi_band_distribution(spark, tables_dir):
    return R.aqi_band_distribution(_aqi(spark, tables_dir))


def area_yearly_change(spark, tables_dir):
    return R.area_yearly_change(_aqi(spark, tables_dir))


def state_yearly_rank(spark, tables_dir):
    return R.state_yearly_rank(_aqi(spark, tables_dir))


def area_rolling_mean_30d(spark, tables_dir):
    return R.area_rolling_mean_30d(_aqi(spark, tables_dir))


def area_unhealthy_streaks(spark, tables_dir):
    return R.area_unhealthy_streaks(_aqi(spark, tables_dir))


def pollution_episodes(spark, tables_dir):
    return R.pollution_episodes(_aqi(spark, tables_dir))


def aqi_quality_report(spark, tables_dir):
    return R.aqi_quality_report(_aqi(spark, tables_dir))


def duplicate_row_report(spark, tables_dir):
    return R.duplicate_row_report(load_tables(spark, tables_dir))


def late_arrival_report(spark, tables_dir):
    return R.late_arrival_report(_aqi(spark, tables_dir))


def pollutant_frequency_ranks(spark, tables_dir):
    return R.pollutant_frequency_ranks(_aqi(spark, tables_dir))


def top_states_by_coverage(spark, tables_dir):
    return R.top_states_by_coverage(_aqi(spark, tables_dir))


def state_seasonal_profile(spark, tables_dir):
    return R.state_seasonal_profile(_aqi(spark, tables_dir))


def state_peak_month(spark, tables_dir):
    return R.state_peak_month(_aqi(spark, tables_dir))


def area_day_offsets(spark, tables_dir):
    return R.area_day_offsets(_aqi(spark, tables_dir))


def area_unhealthy_counts(spark, tables_dir):
    return R.area_unhealthy_counts(_aqi(spark, tables_dir))


def area_trend_slopes(spark, tables_dir):
    return R.area_trend_slopes(_aqi(spark, tables_dir))


def monthly_health_events(spark, tables_dir):
    return R.monthly_health_events(_idsp(spark, tables_dir))


def state_monthly_aqi_spikes(spark, tables_dir):
    return R.state_monthly_aqi_spikes(_aqi(spark, tables_dir))


def vehicle_monthly_growth(spark, tables_dir):
    return R.vehicle_monthly_growth(_vahan(spark, tables_dir))


def vehicle_fuel_mix(spark, tables_dir):
    return R.vehicle_fuel_mix(_vahan(spark, tables_dir))


def vehicle_yoy_growth(spark, tables_dir):
    return R.vehicle_yoy_growth(_vahan(spark, tables_dir))


def vehicle_registration_rollup(spark, tables_dir):
    return R.vehicle_registration_rollup(_vahan(spark, tables_dir))


def rto_top_registrations(spark, tables_dir):
    return R.rto_top_registrations(_vahan(spark, tables_dir))


def area_percentiles_exact(spark, tables_dir):
    return R.area_percentiles_exact(_aqi(spark, tables_dir))


def disease_frequency_ranks(spark, tables_dir):
    return R.disease_frequency_ranks(_idsp(spark, tables_dir))


def district_outbreak_hotspots(spark, tables_dir):
    return R.district_outbreak_hotspots(_idsp(spark, tables_dir))


def state_month_panel(spark, tables_dir):
    return R.state_month_panel(_aqi(spark, tables_dir), _idsp(spark, tables_dir), _vahan(spark, tables_dir))


def pollutant_component_counts(spark, tables_dir):
    return R.pollutant_component_counts(_aqi(spark, tables_dir))


def pollutant_season_mix(spark, tables_dir):
    return R.pollutant_season_mix(_aqi(spark, tables_dir))


def metro_vs_other_monthly(spark, tables_dir):
    return R.metro_vs_other_monthly(_aqi(spark, tables_dir))


def national_worst_days(spark, tables_dir):
    return R.national_worst_days(_aqi(spark, tables_dir))


def area_coverage_gaps(spark, tables_dir):
    return R.area_coverage_gaps(_aqi(spark, tables_dir))


def area_spike_anomalies(spark, tables_dir):
    return R.area_spike_anomalies(_aqi(spark, tables_dir))


def area_daily_gap_fill(spark, tables_dir):
    return R.area_daily_gap_fill(_aqi(spark, tables_dir))


def disease_seasonality(spark, tables_dir):
    return R.disease_seasonality(_idsp(spark, tables_dir))


def outbreak_counts_by_state_year(spark, tables_dir):
    return R.outbreak_counts_by_state_year(_idsp(spark, tables_dir))


# ---------------------------------------------------------------- approximate and samples


def approx_distinct_areas_by_state(spark, tables_dir):
    return E.approx_distinct_areas_by_state(_aqi(spark, tables_dir))


def approx_area_percentiles(spark, tables_dir):
    return E.approx_area_percentiles(_aqi(spark, tables_dir))


def approx_top_areas(spark, tables_dir):
    return E.approx_top_areas(_aqi(spark, tables_dir))


def aqi_stratified_sample(spark, tables_dir):
    return E.aqi_stratified_sample(_aqi(spark, tables_dir))


# ---------------------------------------------------------------- ingest and upserts


def _ingest(spark, tables_dir, name, checker, columns):
    root = run_root(spark, tables_dir, "ingest")
    ingest.write_ingest(checker(_t(spark, tables_dir, name)), columns, root, name)
    return read_published(spark, root, name)


def aqi_ingest(spark, tables_dir):
    """Typed readings table; invalid rows go to ``aqi_quarantine``."""
    return _ingest(spark, tables_dir, "aqi", ingest.aqi_checked, ingest.AQI_COLUMNS)


def idsp_ingest(spark, tables_dir):
    """Typed outbreak table; invalid rows go to ``idsp_quarantine``."""
    return _ingest(spark, tables_dir, "idsp", ingest.idsp_checked, ingest.IDSP_COLUMNS)


def vahan_ingest(spark, tables_dir):
    """Typed registrations table; invalid rows go to ``vahan_quarantine``."""
    return _ingest(spark, tables_dir, "vahan", ingest.vahan_checked, ingest.VAHAN_COLUMNS)


def population_ingest(spark, tables_dir):
    """Typed population table; invalid rows go to ``population_projection_quarantine``."""
    return _ingest(spark, tables_dir, "population_projection", ingest.population_checked, ingest.POPULATION_COLUMNS)


def aqi_current_upsert(spark, tables_dir):
    """Merge the valid bulletins into the stored current readings table."""
    folder = f"{run_root(spark, tables_dir, 'current')}/readings_by_month"
    batch = ingest.aqi_valid(_aqi(spark, tables_dir))
    current.upsert_readings(batch, folder)
    table = current.stored_readings(spark, folder)
    return batch if table is None else table.select(*batch.columns)


def aqi_monthly_table(spark, tables_dir):
    """Store typed readings by month in two loads, before and from 2026 on; rows per month and load."""
    from pyspark.sql import functions as F

    root = run_root(spark, tables_dir, "monthly_readings")
    readings = ingest.aqi_valid(_aqi(spark, tables_dir))
    early = F.unix_micros("received_at") < F.unix_micros(F.lit("2026-01-01T00:00:00Z").cast("timestamp"))
    loads = {"until_2025": early, "from_2026": ~early}
    for name, arrived in loads.items():
        monthly.write_load(readings.where(arrived), root, name)
    counts = (F.count_if(F.col("load") == name).alias(c) for name, c in zip(loads, ("first_load", "second_load")))
    return monthly.read_months(spark, root, list(loads)).groupBy(*monthly.MONTH).agg(*counts)


def idsp_outbreak_upsert(spark, tables_dir):
    """Merge all outbreak reports into the stored current outbreak table."""
    folder = f"{run_root(spark, tables_dir, 'current')}/outbreaks_by_bucket"
    batch = current.typed_outbreaks(_idsp(spark, tables_dir))
    current.upsert_outbreaks(batch, folder)
    table = current.stored_outbreaks(spark, folder)
    return batch if table is None else table.select(*batch.columns)


# ---------------------------------------------------------------- report run


def market_fit_report_run(spark, tables_dir):
    """Write the ten market-fit analyses once each, resuming after a stop.

    Changed tables start a new run.
    """
    from airshed.plans.report_run import ANALYSES, run_reports

    inputs = files_tag(spark, *(table_path(tables_dir, t) for t in TABLES))
    root = f"{run_root(spark, tables_dir, 'market_fit_report')}/{inputs}"
    return run_reports(spark, tables_dir, root, {n: globals()[n] for n in ANALYSES})


# ---------------------------------------------------------------- models


def _model_dir(spark, tables_dir, name):
    return f"{run_root(spark, tables_dir, 'models')}/{name}/{uuid.uuid4().hex[:12]}"


def area_seasonal_clusters(spark, tables_dir):
    from airshed.models.clusters import seasonal_clusters

    return seasonal_clusters(_aqi(spark, tables_dir))


def aqi_monthly_forecast(spark, tables_dir):
    """Forecast the 12 months after the data; the backtest and fit are stored."""
    from pyspark.sql import functions as F

    from airshed.models import forecast

    history = forecast.monthly_history(_aqi(spark, tables_dir)).persist()
    errors = forecast.backtest(history).first().asDict()
    method = forecast.choose(forecast.backtest(forecast.without_last_year(history), min_months=12).first().asDict())
    root = run_root(spark, tables_dir, "models")
    span = history.agg(F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"))
    report = span.select(
        F.lit(method).alias("method"),
        "first_idx",
        "last_idx",
        *[F.lit(errors[c]).cast("double").alias(f"mae_{c}") for c in (*forecast.CANDIDATES, "reference_naive")],
    )
    publish(report, root, "forecast_backtest")
    publish(forecast.monthly_forecast(history, method), root, "forecast")
    history.unpersist()
    return read_published(spark, root, "forecast")


def status_classifier(spark, tables_dir):
    """Per-category test quality; the model and overall accuracy are stored."""
    from airshed.models import classifier

    rows = classifier.labelled(_aqi(spark, tables_dir))
    train, test = classifier.split(rows)
    model = classifier.fit(train)
    model.write().save(_model_dir(spark, tables_dir, "status_classifier"))
    predictions = model.transform(test).select("label", "prediction").persist()
    root = run_root(spark, tables_dir, "models")
    publish(classifier.accuracy(predictions), root, "status_classifier_accuracy")
    publish(classifier.per_label_quality(predictions), root, "status_classifier_quality")
    predictions.unpersist()
    return read_published(spark, root, "status_classifier_quality")


def outbreak_cases_model(spark, tables_dir):
    """Fitted against actual monthly cases; the model is stored."""
    from airshed.models import cases

    panel = cases.case_panel(_aqi(spark, tables_dir), _idsp(spark, tables_dir)).persist()
    model = cases.fit(panel)
    model.write().save(_model_dir(spark, tables_dir, "outbreak_cases"))
    out = cases.fitted_cases(model, panel)
    root = run_root(spark, tables_dir, "models")
    publish(out, root, "outbreak_cases_fitted")
    panel.unpersist()
    return read_published(spark, root, "outbreak_cases_fitted")


# ---------------------------------------------------------------- launch timing


def area_weekday_profile(spark, tables_dir):
    return R.area_weekday_profile(_aqi(spark, tables_dir))


def purifier_season_calendar(spark, tables_dir):
    return R.purifier_season_calendar(_aqi(spark, tables_dir))


# ---------------------------------------------------------------- outbreaks and revisions


def aqi_figure_revisions(spark, tables_dir):
    return revisions.figure_revisions(_aqi(spark, tables_dir))


def episode_health_followup(spark, tables_dir):
    return health_events.episode_health_followup(_aqi(spark, tables_dir), _idsp(spark, tables_dir))


def outbreak_weekly_surges(spark, tables_dir):
    return health_events.outbreak_weekly_surges(_idsp(spark, tables_dir))


# ---------------------------------------------------------------- tables by name


def conform_state_names(spark, tables_dir):
    """Write the four tables with one spelling per state, in a new folder; return all spellings found."""
    folder = f"{run_root(spark, tables_dir, 'conformed')}/{uuid.uuid4().hex[:12]}"
    return spellings.write_conformed(load_tables(spark, tables_dir), folder)


def register_tables(spark, tables_dir):
    """Register the four raw tables as views and count their rows with SQL."""
    from airshed.sources.tables import register_tables as register

    register(load_tables(spark, tables_dir))
    return spark.sql(
        " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS total_rows FROM {t}" for t in TABLES)
    )


def table_scan(spark, tables_dir):
    """Every row and column of the bulletins table, through its view."""
    from airshed.sources.tables import register_tables as register

    register({"aqi": _aqi(spark, tables_dir)})
    return spark.table("aqi")


# ---------------------------------------------------------------- product and launch


def area_trend_test(spark, tables_dir):
    return trends.area_trend_test(_aqi(spark, tables_dir))


def filter_coverage_plan(spark, tables_dir):
    return product.filter_coverage_plan(_aqi(spark, tables_dir))


def area_product_brief(spark, tables_dir):
    return product.area_product_brief(_aqi(spark, tables_dir))


def state_launch_plan(spark, tables_dir):
    return product.state_launch_plan(state_demand_score(spark, tables_dir), _aqi(spark, tables_dir))


def outbreak_case_crossover(spark, tables_dir):
    return health_events.outbreak_case_crossover(_idsp(spark, tables_dir), _aqi(spark, tables_dir))
