"""Ready-made analyses over a folder of inputs.

Each function takes a session and the folder holding the input tables
(``enrolment_counts``, ``demographic_update_counts``, ``biometric_update_counts``,
``urban_local_bodies``, ``rural_villages``, ``centre_zones``; for the national analyses also
``state_centre_zones`` and ``district_population``) and returns the
analysis as a lazy DataFrame.  Optional keyword arguments are the view
parameters of the dashboard (state, volume floor, list length).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolscope.functions.cleaning import canonical_state, district_key
from enrolscope.operators import area, audit, capacity, coverage, crosswalk, demand, directory, forecast, prepare, segmentation, settlement, views
from enrolscope.operators.fact_table import write_by_month
from enrolscope.plans.data import ServiceData
from enrolscope.session import scratch_path, work_dir
from enrolscope.sources import extracts
from enrolscope.sources.extracts import ServiceInputs


def _written(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """``df`` written as a table to ``out_dir``, or to a new folder, and read back."""
    out = out_dir or scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(out)
    return df.sparkSession.read.parquet(out)


# ---------------------------------------------------------------- preparation


def clean_state_names(spark: SparkSession, folder: str) -> DataFrame:
    data = ServiceData(spark, folder)
    return prepare.clean_state_names(*data.raw_facts().values())


def clean_district_names(spark: SparkSession, folder: str) -> DataFrame:
    data = ServiceData(spark, folder)
    return prepare.clean_district_names(*data.raw_facts().values())


def build_pincode_area_map(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _written(ServiceData(spark, folder).area_map, "pincode-area-map", out_dir)


def prepare_enrolment_facts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return write_by_month(ServiceData(spark, folder).prepared("enrolment"), out_dir or scratch_path(spark, "prepared-enrolment"))


def prepare_demographic_facts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return write_by_month(ServiceData(spark, folder).prepared("demographic"), out_dir or scratch_path(spark, "prepared-demographic"))


def prepare_biometric_facts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return write_by_month(ServiceData(spark, folder).prepared("biometric"), out_dir or scratch_path(spark, "prepared-biometric"))


def prepare_centre_zones(spark: SparkSession, folder: str) -> DataFrame:
    return ServiceData(spark, folder).zones


def cleaning_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _written(prepare.cleaning_rejects(ServiceData(spark, folder).raw_facts()), "cleaning-rejects", out_dir)


def district_month_rollup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return _written(ServiceData(spark, folder).lazy_rollup(), "district-month-rollup", out_dir)


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    """States of the enrolment lines that survive cleaning; no pincode lookup is needed."""
    raw = ServiceData(spark, folder).raw("enrolment")
    kept = raw.select(canonical_state(F.col("state")).alias("state"),
                      district_key(F.col("district")).alias("district_clean"))
    return kept.where(F.col("state").isNotNull() & F.col("district_clean").isNotNull()).select("state").distinct()

# ---------------------------------------------------------------- coverage


def _shares(spark: SparkSession, folder: str):
    data = ServiceData(spark, folder)
    rollup = data.rollup("enrolment")
    return rollup, coverage.district_age_shares(rollup)


def district_age_shares(spark: SparkSession, folder: str) -> DataFrame:
    return _shares(spark, folder)[1]


def state_age_shares(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.state_age_shares(ServiceData(spark, folder).rollup("enrolment"))


def age_share_matrix(spark: SparkSession, folder: str, state: str | None = None, min_total: int = 100,
                     top_n: int = 12) -> DataFrame:
    return coverage.age_share_matrix(_shares(spark, folder)[1], state, min_total, top_n)


def lowest_coverage_districts(spark: SparkSession, folder: str, state: str | None = None,
                              min_total: int = 100, n: int = 12) -> DataFrame:
    return coverage.lowest_coverage_districts(_shares(spark, folder)[1], state, min_total, n)


def top_late_childhood_states(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return coverage.top_late_childhood_states(state_age_shares(spark, folder), n)


def low_childhood_trend(spark: SparkSession, folder: str, state: str | None = None, min_total: int = 100,
                        n: int = 12) -> DataFrame:
    rollup, shares = _shares(spark, folder)
    return coverage.low_childhood_trend(rollup, shares, state, min_total, n)


def mean_early_share(spark: SparkSession, folder: str, state: str | None = None,
                     min_total: int = 100) -> DataFrame:
    return coverage.mean_early_share(_shares(spark, folder)[1], state, min_total)

# ---------------------------------------------------------------- update demand


def monthly_service_balance(spark: SparkSession, folder: str) -> DataFrame:
    return demand.monthly_service_balance(ServiceData(spark, folder).rollup("enrolment", "biometric"))


def update_dominant_months(spark: SparkSession, folder: str) -> DataFrame:
    return demand.update_dominant_months(monthly_service_balance(spark, folder))


def service_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return demand.service_kpis(ServiceData(spark, folder).rollup())


def district_service_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return demand.district_service_metrics(ServiceData(spark, folder).rollup())


def district_update_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return demand.district_update_ratios(district_service_metrics(spark, folder))


def update_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return demand.update_hotspots(district_update_ratios(spark, folder))


def district_ratio_view(spark: SparkSession, folder: str, state: str | None = None,
                        min_total: int = 100) -> DataFrame:
    return demand.district_ratio_view(district_update_ratios(spark, folder), state, min_total)


def top_update_pressure(spark: SparkSession, folder: str, state: str | None = None, min_total: int = 100,
                        n: int = 15) -> DataFrame:
    return demand.top_update_pressure(district_update_ratios(spark, folder), state, min_total, n)

# ---------------------------------------------------------------- rural / urban


def exclusion_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return area.exclusion_watchlist(ServiceData(spark, folder).rollup("enrolment"))


def approx_exclusion_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return area.approx_exclusion_watchlist(ServiceData(spark, folder).rollup("enrolment"))


def area_share_distribution(spark: SparkSession, folder: str, state: str | None = None,
                            min_total: int = 100) -> DataFrame:
    return area.area_share_distribution(exclusion_watchlist(spark, folder), state, min_total)


def approx_area_share_distribution(spark: SparkSession, folder: str, state: str | None = None,
                                   min_total: int = 100) -> DataFrame:
    shares = area.area_child_share(ServiceData(spark, folder).rollup("enrolment"))
    return area.approx_area_share_distribution(shares, state, min_total)


def top_urban_watchlist(spark: SparkSession, folder: str, state: str | None = None, min_total: int = 100,
                        n: int = 12) -> DataFrame:
    return area.top_urban_watchlist(exclusion_watchlist(spark, folder), state, min_total, n)

# ---------------------------------------------------------------- capacity


def centre_load(spark: SparkSession, folder: str, state: str = capacity.DEFAULT_CAPACITY_STATE) -> DataFrame:
    data = ServiceData(spark, folder)
    ratios = demand.district_update_ratios(demand.district_service_metrics(data.rollup()))
    return capacity.centre_load(ratios, data.zones, state)


def capacity_pressure(spark: SparkSession, folder: str, state: str = capacity.DEFAULT_CAPACITY_STATE,
                      min_centres: float = 0) -> DataFrame:
    return capacity.capacity_pressure(centre_load(spark, folder, state), min_centres)


def top_centre_load(spark: SparkSession, folder: str, state: str = capacity.DEFAULT_CAPACITY_STATE,
                    min_centres: float = 0, n: int = 12) -> DataFrame:
    return capacity.top_centre_load(centre_load(spark, folder, state), min_centres, n)

# ---------------------------------------------------------------- demand model


def _model_run(spark: SparkSession, folder: str):
    from enrolscope.plans.forecast_job import DemandModelRun

    return DemandModelRun(ServiceData(spark, folder))


def district_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.district_month_panel(ServiceData(spark, folder).rollup("enrolment", "biometric"))


def demand_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.demand_lag_features(district_month_panel(spark, folder))


def demand_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.demand_feature_rows(demand_lag_features(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    split = forecast.holdout_split(demand_feature_rows(spark, folder))
    return split.select("month", "state", "district_clean", "is_test")


def fit_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted model described tree by tree (weight, nodes, depth)."""
    return forecast.model_trees(spark, _model_run(spark, folder).model)


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _model_run(spark, folder).metrics()


def latest_month_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return _model_run(spark, folder).forecast()


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return _model_run(spark, folder).importance()


def top_forecast_districts(spark: SparkSession, folder: str, state: str | None = None, n: int = 12) -> DataFrame:
    return forecast.top_forecast_districts(latest_month_forecast(spark, folder), state, n)


def top_model_drivers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return forecast.top_model_drivers(feature_importance(spark, folder), n)


def demand_forecast_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from enrolscope.plans.forecast_job import demand_forecast_job as run_job

    return run_job(ServiceData(spark, folder), out_dir)

# ---------------------------------------------------------------- segmentation


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.standardize_features(district_service_metrics(spark, folder))


def _scaled(spark: SparkSession, folder: str) -> DataFrame:
    return _scaled_metrics(district_service_metrics(spark, folder))


def _scaled_metrics(metrics: DataFrame) -> DataFrame:
    """Standardized metrics, computed once for the clustering that reads them repeatedly."""
    work_dir(metrics.sparkSession)
    return segmentation.standardize_features(metrics).checkpoint(eager=True)


def cluster_ward(spark: SparkSession, folder: str, k: int = segmentation.DEFAULT_K) -> DataFrame:
    return segmentation.ward_labels(_scaled(spark, folder), k)


def cluster_bisecting(spark: SparkSession, folder: str, k: int = segmentation.DEFAULT_K) -> DataFrame:
    return segmentation.cluster_bisecting(_scaled(spark, folder), k)


def cluster_kmeans(spark: SparkSession, folder: str, k: int = segmentation.DEFAULT_K) -> DataFrame:
    return segmentation.cluster_kmeans(_scaled(spark, folder), k)


def cluster_dbscan(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.dbscan_labels(_scaled(spark, folder))


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.pca_projection(_scaled(spark, folder))


def segment_districts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Segment districts and write the segmented table; returns the written table."""
    segments = segmentation.segment_districts(district_service_metrics(spark, folder))
    return _written(segments.select(*segmentation.SEGMENT_COLUMNS), "segments", out_dir)


def _one_method_segments(spark: SparkSession, folder: str, method: str) -> DataFrame:
    """District metrics with the labels of one clustering method only.

    Each method reads the same national standardization on its own, so its labels are
    those ``segment_districts`` attaches; the other methods need not run.
    """
    views.check_method(method)
    metrics = district_service_metrics(spark, folder)
    scaled = _scaled_metrics(metrics)
    labels = {"cluster_dbscan": segmentation.dbscan_labels,
              "cluster_agnes": segmentation.ward_labels,
              "cluster_diana": segmentation.cluster_bisecting}[method](scaled)
    return metrics.join(labels, segmentation.KEY, "left")


def cluster_view(spark: SparkSession, folder: str, state: str | None = None,
                 method: str = "cluster_dbscan") -> DataFrame:
    return views.cluster_view(_one_method_segments(spark, folder, method), state, method)


def cluster_sizes(spark: SparkSession, folder: str, method: str = "cluster_dbscan",
                  state: str | None = None) -> DataFrame:
    return views.cluster_sizes(_one_method_segments(spark, folder, method), state, method)


def density_outliers(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    metrics = district_service_metrics(spark, folder)
    labels = segmentation.dbscan_labels(_scaled_metrics(metrics))
    return views.density_outliers(metrics.join(labels, segmentation.KEY), state)

# ---------------------------------------------------------------- overview and browsing


def executive_highlights(spark: SparkSession, folder: str) -> DataFrame:
    data = ServiceData(spark, folder)
    rollup = data.rollup()
    ratios = demand.district_update_ratios(demand.district_service_metrics(rollup))
    shares = coverage.district_age_shares(rollup)
    return views.executive_highlights(shares, demand.update_hotspots(ratios), capacity.centre_load(ratios, data.zones))


BROWSABLE_TABLES = ("enrolment", "demographic", "biometric", "district_ratios", "forecast", "capacity", "clusters")


def browsable_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the seven tables offered for browsing and download."""
    data = ServiceData(spark, folder)
    if name in ("enrolment", "demographic", "biometric"):
        return data.prepared(name)
    if name == "district_ratios":
        return district_update_ratios(spark, folder)
    if name == "forecast":
        return latest_month_forecast(spark, folder)
    if name == "capacity":
        return centre_load(spark, folder)
    if name == "clusters":
        return segment_districts(spark, folder)
    raise ValueError(f"name must be one of {BROWSABLE_TABLES}, not {name!r}")


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the seven browsable tables, computed without fitting models.

    All counts come from one rollup, which carries the number of lines behind each row.
    """
    from enrolscope.plans.forecast_job import forecast_row_count

    data = ServiceData(spark, folder)
    rollup = data.rollup()
    metrics = demand.district_service_metrics(rollup)
    ratios = demand.district_update_ratios(metrics)
    lines = F.coalesce(F.sum("lines"), F.lit(0)).alias("rows")
    facts = {fact: (rollup.where(F.col("fact") == fact).agg(lines), len(prepare.prepared_columns(fact)))
             for fact in extracts.FACTS}
    return views.table_profile({
        **facts,
        "district_ratios": (ratios, len(demand.RATIO_COLUMNS)),
        "forecast": (forecast_row_count(data), len(forecast.FORECAST_COLUMNS)),
        "capacity": (capacity.centre_load(ratios, data.zones), 8),
        "clusters": (metrics, len(segmentation.SEGMENT_COLUMNS)),
    })


def export_result_csv(spark: SparkSession, folder: str, name: str = "district_ratios",
                      out_file: str | None = None) -> DataFrame:
    """Write one browsable table as a CSV file and return it as read back."""
    table = browsable_table(spark, folder, name)
    out = out_file or f"{scratch_path(spark, f'export-{name}')}.csv"
    views.export_csv(table, out)
    return views.read_exported_csv(spark, out, table.schema)


def refresh_dashboard_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from enrolscope.plans.refresh import refresh_dashboard_tables as run

    return run(spark, folder, out_dir)


def late_line_share(spark: SparkSession, folder: str) -> DataFrame:
    """How many dated lines of each file month belong to an earlier month, per fact."""
    from enrolscope.operators.arrivals import late_line_share as shares
    from enrolscope.sources.extracts import FACTS

    data = ServiceData(spark, folder)
    return shares({fact: data.prepared(fact) for fact in FACTS})


def audit_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of repeated, redelivered, dropped and unreadable lines for every delivered file."""
    return audit.audit_extract_files(ServiceData(spark, folder).raw_facts())


def revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How much late lines and revisions changed each month's totals."""
    return audit.revision_impact(ServiceData(spark, folder).raw_facts())


def district_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The raw spellings that map to each district key."""
    return audit.district_name_variants(ServiceData(spark, folder).raw_facts())


def settled_district_totals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Monthly district totals with and without lines that a later file delivers again.

    The lines that count are written to ``out_dir``, or to a new folder, under the names of
    the extracts, so that other analyses can read them in place of the extracts.
    """
    delivered = ServiceData(spark, folder).raw_facts()
    out = ServiceInputs.in_folder(out_dir or scratch_path(spark, "settled-extracts"))
    work_dir(spark)
    totals = settlement.district_totals(delivered).checkpoint(eager=True)
    busy = settlement.busy_districts(totals)
    for fact, raw in delivered.items():
        settlement.settled_lines(raw, fact, busy.get(fact, ())).write.mode("overwrite").parquet(out.fact_path(fact))
    return settlement.settled_district_totals(delivered, ServiceData(spark, out).raw_facts(), totals)


# ---------------------------------------------------------------- national planning


def state_update_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Updates per enrolment and hotspots of every state."""
    return demand.state_update_ratios(district_update_ratios(spark, folder))


def national_capacity_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Load per centre and lacking centres in all states that publish their centres."""
    return capacity.national_capacity_plan(district_update_ratios(spark, folder), ServiceData(spark, folder).state_zones)


def reconciled_district_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Service totals per official district, with all its spellings."""
    data = ServiceData(spark, folder)
    return directory.reconciled_district_totals(
        demand.district_service_metrics(data.rollup()), extracts.read_urban_directory(spark, data.inputs),
        extracts.read_rural_directory(spark, data.inputs))


def district_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolments per 100 residents of every district."""
    return directory.district_penetration(district_age_shares(spark, folder),
                                          extracts.read_population(spark, ServiceData(spark, folder).inputs))


def pincode_service_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Places, enrolments and days without service of every directory pincode."""
    data = ServiceData(spark, folder)
    work_dir(spark)
    lines = prepare.cleaning_flags(data.raw("enrolment")).where("kept")
    return directory.pincode_service_coverage(
        extracts.read_urban_directory(spark, data.inputs), extracts.read_rural_directory(spark, data.inputs),
        directory.enrolments_by_pincode(lines).checkpoint(eager=True))


def next_month_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Biometric demand expected in the month after the data ends, with a backtest."""
    work_dir(spark)
    return forecast.next_month_forecast(district_month_panel(spark, folder).checkpoint(eager=True))


# ---------------------------------------------------------------- official districts


def district_crosswalk(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The official district of every place name in the extracts, centre lists and population table."""
    return _written(_crosswalk(ServiceData(spark, folder)), "district-crosswalk", out_dir)


def _crosswalk(data: ServiceData) -> DataFrame:
    population = extracts.read_population(data.spark, data.inputs)
    return crosswalk.district_crosswalk(data.rollup(), data.state_zones, population, data.official_names)


def district_scorecard(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Residents, enrolments, updates and centres of every official district."""
    data = ServiceData(spark, folder)
    links = _written(_crosswalk(data), "district-crosswalk", None)
    card = crosswalk.district_scorecard(links, demand.district_service_metrics(data.rollup()), data.state_zones,
                                        extracts.read_population(spark, data.inputs), data.official_names)
    return _written(card, "district-scorecard", out_dir)


def plan_new_centres(spark: SparkSession, folder: str, budget: int = 500) -> DataFrame:
    """Where ``budget`` new centres relieve the most crowded districts first."""
    return crosswalk.plan_new_centres(district_scorecard(spark, folder), budget)


def misplaced_pincodes(spark: SparkSession, folder: str) -> DataFrame:
    """Service lines whose pincode lies in another district than the one they name."""
    data = ServiceData(spark, folder)
    names = data.official_names
    return crosswalk.misplaced_pincodes(
        crosswalk.lines_by_pincode(data.raw_facts()).checkpoint(eager=True), extracts.read_urban_directory(spark, data.inputs),
        extracts.read_rural_directory(spark, data.inputs), names)


def demand_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a district's services rose far above all its earlier months."""
    data = ServiceData(spark, folder)
    return crosswalk.demand_surges(data.rollup(), data.official_names)
