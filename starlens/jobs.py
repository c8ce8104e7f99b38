"""Runnable jobs: each takes a SparkSession and the folder holding the star tables.

These are the entry points a scheduler or an interactive session calls. Each reads the tables it needs
lazily with their declared schemas and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlens.ml import dataset as ml_dataset
from starlens.ml import next_purchase, recommendations, returning, workflow
from starlens.ml import segments as ml_segments
from starlens.plans import (
    active_customers,
    approximate,
    baskets,
    cleaning,
    cohorts,
    concentration,
    costs,
    customers,
    fields,
    forecast,
    hierarchy,
    open_orders,
    promotions,
    quality,
    reports,
    segments,
    versions,
    visits,
    wide,
)
from starlens.sources import csv_files, ingest
from starlens.sources.schemas import OTHER_SCHEMAS, STAR_SCHEMAS
from starlens.sources.tables import StarTables, load_raw, load_star, read_table
from starlens.sources.writers import write_counted
from starlens.storage import dir_for_inputs, fresh_dir, stored
from starlens.streaming import ingest as stream_ingest
from starlens.streaming import events, keyed_store, order_lines, running
from starlens.streaming.source import sales_stream, table_stream
from starlens.functions.naming import rename_snake_case, snake_case_names
from starlens.sources.tables import table_path


def product_sales_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_sales_profit(load_star(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(load_star(spark, tables_dir))


def revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_share(load_star(spark, tables_dir))


def category_sales_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_sales_profit(load_star(spark, tables_dir))


def subcategory_sales_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.subcategory_sales_profit(load_star(spark, tables_dir))


def territory_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.territory_sales(load_star(spark, tables_dir))


def income_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.income_sales(load_star(spark, tables_dir))


def occupation_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.occupation_sales(load_star(spark, tables_dir))


def income_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.income_category_sales(load_star(spark, tables_dir))


def income_category_sales_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.income_category_sales_as_written(load_star(spark, tables_dir))


def sales_profit_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_profit_points(load_star(spark, tables_dir))


def territory_yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.territory_yearly_sales(load_star(spark, tables_dir))


def product_family_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_family_sales(load_star(spark, tables_dir))


def sales_missing_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_missing_product(load_star(spark, tables_dir))


def sales_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_preview(load_star(spark, tables_dir))


def sales_business_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_business_report(load_star(spark, tables_dir))


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.monthly_sales_trend(load_star(spark, tables_dir))


def customer_segment_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.customer_segment_sales(load_star(spark, tables_dir))


def product_version_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.product_version_sales(load_star(spark, tables_dir))


def discount_effect_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.discount_effect_sales(load_star(spark, tables_dir))


def ship_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.ship_delay_report(load_star(spark, tables_dir))


def repeat_customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.repeat_customer_sales(load_star(spark, tables_dir))


def basket_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.basket_size_report(load_star(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the figures of every customer into a fresh folder and summarise them."""
    path = fresh_dir(spark, "customer_lifetime_value")
    return customers.customer_lifetime_value(load_star(spark, tables_dir), path)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(load_star(spark, tables_dir))


def monthly_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.monthly_sales_forecast(load_star(spark, tables_dir))


def product_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.product_hierarchy(load_star(spark, tables_dir))


def clean_sales_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined order lines into a fresh folder; one row per order line."""
    return cleaning.clean_sales_table(load_star(spark, tables_dir), fresh_dir(spark, "clean_sales_table"))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the seven tables as stored: position, name and type (schemas only)."""
    stored = {name: read_table(spark, tables_dir, name, declared=False) for name in STAR_SCHEMAS}
    return quality.schema_report(spark, stored)


def source_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join keys as stored: tables are read without their declared schemas, which would hide drift."""
    stored = {name: read_table(spark, tables_dir, name, declared=False) for name in STAR_SCHEMAS}
    return quality.source_key_audit(spark, StarTables.from_frames(stored))


def repeated_row_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_row_groups(load_star(spark, tables_dir))


def dimension_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dimension_key_duplicates(spark, load_raw(spark, tables_dir))


def fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fact_orphan_keys(load_star(spark, tables_dir))


def post_join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.post_join_audit(load_star(spark, tables_dir))


def measure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.measure_summary(load_star(spark, tables_dir))


def ingest_star_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the seven tables renamed to snake case into a fresh folder; one row per table."""
    return ingest.ingest_star_tables(spark, tables_dir, fresh_dir(spark, "ingest_star_tables"))


def build_sales_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the denormalised sales table into a fresh folder and return the written table."""
    star = load_star(spark, tables_dir)
    path = fresh_dir(spark, "build_sales_wide")
    written = write_counted(wide.sales_wide(star), path)
    expected = star.sales.count()
    if written != expected:
        raise RuntimeError(f"wide table has {written} rows, the fact table {expected}")
    return spark.read.parquet(path)


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip each stored table through headered CSV with inferred types."""
    folder = fresh_dir(spark, "csv_scan_inferred")
    rows = [
        csv_files.csv_round_trip(spark, name, read_table(spark, tables_dir, name), folder)
        for name in STAR_SCHEMAS
    ]
    schema = "table_name string, rows_read bigint, columns_read int, names_match boolean, text_intact boolean"
    return spark.createDataFrame(rows, schema)


def approx_distinct_customers_by_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_territory(load_star(spark, tables_dir))


def approx_sales_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_sales_quantiles_by_category(load_star(spark, tables_dir))


def sampled_sales_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.sampled_sales_points(load_star(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concentration.revenue_concentration(load_star(spark, tables_dir))


def sales_version_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.sales_version_in_force(load_star(spark, tables_dir))


def fill_missing_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.fill_missing_costs(load_star(spark, tables_dir))


def promotion_discount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    promotion = rename_snake_case(read_table(spark, tables_dir, "dim_promotion"))
    return promotions.promotion_discount_audit(load_star(spark, tables_dir), promotion)


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.customer_retention_cohorts(load_star(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml_segments.customer_segments(load_star(spark, tables_dir))


def orders_open_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_orders.orders_open_together(load_star(spark, tables_dir))


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each day's customers, then answer every 30-day range from these."""
    daily = stored(active_customers.daily_customers(load_star(spark, tables_dir).sales), "daily_customers")
    return active_customers.rolling_active_customers(daily)


def event_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.event_visits(read_table(spark, tables_dir, "events"))


def event_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fields.field_profile(read_table(spark, tables_dir, "events"), "props")


# --- category prediction ----------------------------------------------------------------------


def ml_labeled_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml_dataset.labeled_dataset(load_star(spark, tables_dir))


def category_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.category_label_index(spark, load_star(spark, tables_dir))


def labeled_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.labeled_summary(load_star(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.feature_vectors(load_star(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.train_test_split(load_star(spark, tables_dir))


def random_forest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.random_forest_predictions(load_star(spark, tables_dir))


def logistic_regression_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.logistic_regression_predictions(load_star(spark, tables_dir))


def naive_bayes_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.naive_bayes_predictions(load_star(spark, tables_dir))


def boosted_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.boosted_tree_predictions(load_star(spark, tables_dir))


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.forest_weighted_metrics(load_star(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.forest_confusion_matrix(load_star(spark, tables_dir))


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.forest_feature_importance(spark, load_star(spark, tables_dir))


def category_classifier_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.classifier_benchmark(spark, load_star(spark, tables_dir))


def _tuned_forest(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Candidates and test metrics; both jobs share one search as long as the tables don't change."""
    paths = [table_path(tables_dir, name) for name in STAR_SCHEMAS]
    folder = dir_for_inputs(spark, "tuned_forest", paths)
    return workflow.tuned_forest_results(load_star(spark, tables_dir), folder)


def tuned_forest_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tuned_forest(spark, tables_dir)[0]


def tuned_forest_test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tuned_forest(spark, tables_dir)[1]


def forest_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.forest_grid_search(spark, load_star(spark, tables_dir))


def next_purchase_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_purchase.next_purchase_category(load_star(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.product_recommendations(load_star(spark, tables_dir))


def returning_customer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returning.returning_customer_scores(load_star(spark, tables_dir))


def batch_score_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and store the category model, then load it back, score every sale and write the scores."""
    star = load_star(spark, tables_dir)
    path = fresh_dir(spark, "category_model")
    workflow.store_category_model(star, path)
    return workflow.write_scores(load_star(spark, tables_dir), path, fresh_dir(spark, "scored_sales"))


# --- streaming --------------------------------------------------------------------------------


def _stream_run(spark: SparkSession, job: str, run_dir: str | None) -> tuple[str, str]:
    """Result folder and checkpoint folder of a streaming job.

    A job called again with the same ``run_dir`` resumes from its checkpoint; without one, it starts anew.
    """
    base = run_dir or fresh_dir(spark, job)
    return f"{base}/result", f"{base}/checkpoint"


def incremental_sales_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the fact into a sales table keyed by (order, line), keeping the latest revision."""
    table, checkpoint = _stream_run(spark, "incremental_sales_ingest", run_dir)
    stream_ingest.run_ingest(sales_stream(spark, table_path(tables_dir, "fact_internet_sales")), table, checkpoint)
    columns = snake_case_names(STAR_SCHEMAS["fact_internet_sales"].fieldNames())
    stream_ingest.compact(spark, table, columns)
    return stream_ingest.read_table(spark, table, columns)


def streaming_territory_sales(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    star = load_star(spark, tables_dir)
    result, checkpoint = _stream_run(spark, "streaming_territory_sales", run_dir)
    stream = sales_stream(spark, table_path(tables_dir, "fact_internet_sales"))
    running.run_totals(running.territory_totals(stream, star.territory), result, checkpoint)
    return running.read_totals(spark, result)


def streaming_product_sales_profit(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    star = load_star(spark, tables_dir)
    table, checkpoint = _stream_run(spark, "streaming_product_sales_profit", run_dir)
    stream = sales_stream(spark, table_path(tables_dir, "fact_internet_sales"))
    running.run_product_key_totals(stream, table, checkpoint)
    return running.read_product_sales(spark, table, star.product)


def streaming_daily_sales(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    result, checkpoint = _stream_run(spark, "streaming_daily_sales", run_dir)
    stream = sales_stream(spark, table_path(tables_dir, "fact_internet_sales"))
    running.run_totals(running.daily_totals(stream), result, checkpoint)
    return running.read_totals(spark, result)


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return table_stream(spark, table_path(tables_dir, name), OTHER_SCHEMAS[name])


def streaming_event_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Events per hour and type, each event once, from a stream of events."""
    table, checkpoint = _stream_run(spark, "streaming_event_counts", run_dir)
    keyed_store.run(events.hourly_counts(_stream(spark, tables_dir, "events")), table, checkpoint)
    return events.read_hourly_counts(spark, table)


def streaming_quiet_users(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Users without an event for 48 hours, and when they came back, from a stream of events."""
    table, checkpoint = _stream_run(spark, "streaming_quiet_users", run_dir)
    keyed_store.run(events.user_activity(_stream(spark, tables_dir, "events")), table, checkpoint)
    return events.read_quiet_users(spark, table)


def streaming_order_lines(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Order lines with their orders, from a stream of each."""
    table, checkpoint = _stream_run(spark, "streaming_order_lines", run_dir)
    matches = order_lines.matched_lines(_stream(spark, tables_dir, "orders"), _stream(spark, tables_dir, "lineitem"))
    keyed_store.run(matches, table, checkpoint, mode="append")
    return order_lines.read_matched_lines(spark, table)
