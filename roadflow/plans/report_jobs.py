"""Report jobs: enriched readings, the volume reports, the CSV export and the SQL report."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import forecast, reports
from roadflow.operators.enrich import report_scope
from roadflow.operators.quality import row_frequencies
from roadflow.plans.catalog import enriched, loaded_warehouse
from roadflow.schemas import ENRICHED, ENRICHED_COLUMNS
from roadflow.session import work_dir

ENRICHED_STAR_SQL = resources.files("roadflow.plans").joinpath("enriched_star.sql").read_text()


def stored_rows(rows: DataFrame, name: str) -> DataFrame:
    """The rows written once to a new folder and read back, for jobs that pass over them repeatedly."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def star_join_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched readings of every fact with a known time (no id cap)."""
    return enriched(spark, source_dir)


def report_scope_capped_job(spark: SparkSession, source_dir: str, max_id: int = 61000) -> DataFrame:
    """Enriched readings with fact ids up to ``max_id``; the cap reaches the fact scan."""
    return report_scope(enriched(spark, source_dir, max_id=max_id), max_id)


def star_sql_report_job(spark: SparkSession, source_dir: str, max_id: int | None = None) -> DataFrame:
    """The enriched query as SQL text over the six star tables registered by name."""
    loaded_warehouse(spark, source_dir).register_views()
    return spark.sql(ENRICHED_STAR_SQL, args={"max_id": max_id})


def export_enriched_csv(rows: DataFrame, path: str) -> None:
    """Write enriched rows as headed CSV files in ascending time order, replacing ``path``.

    A range-partitioned sort orders rows across files: reading the part files in name
    order, then line by line, gives ascending (timestamp, traffic_id).
    """
    (
        rows.select(*ENRICHED_COLUMNS)
        .orderBy("timestamp", "traffic_id")
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an enriched export back by header, cast to the enriched types."""
    text = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENRICHED.fields])


def enriched_csv_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export all enriched readings to a new folder and return the files read back."""
    path = work_dir(spark, "enriched-export")
    export_enriched_csv(enriched(spark, source_dir), path)
    return read_enriched_csv(spark, path)


def traffic_report_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report job: export enriched CSV, print row frequencies of the cleaned rows and
    return the weather, peak and congestion volume totals stacked."""
    rows = stored_rows(enriched(spark, source_dir), "report-rows")
    export_enriched_csv(rows, work_dir(spark, "traffic-report"))
    row_frequencies(rows).show(20, truncate=False)
    return reports.report_totals(rows)


def volume_by_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.volume_by_weather(enriched(spark, source_dir))


def volume_by_peak_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.volume_by_peak(enriched(spark, source_dir))


def volume_by_congestion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.volume_by_congestion(enriched(spark, source_dir))


def congestion_by_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.congestion_by_weather(enriched(spark, source_dir))


def avg_volume_by_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_volume_by_hour(enriched(spark, source_dir))


def daily_volume_by_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_volume_by_location(enriched(spark, source_dir))


def weekday_hour_volume_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_hour_volume_profile(enriched(spark, source_dir))


def emissions_by_weather_and_peak_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.emissions_by_weather_and_peak(enriched(spark, source_dir))


def incident_impact_on_speed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.incident_impact_on_speed(enriched(spark, source_dir))


def location_peak_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.location_peak_share(enriched(spark, source_dir))


def row_frequencies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_frequencies(enriched(spark, source_dir))


def travel_time_reliability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.travel_time_reliability(enriched(spark, source_dir))


def vehicle_delay_by_cause_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.vehicle_delay_by_cause(enriched(spark, source_dir))


def traffic_volume_prediction_job(spark: SparkSession, source_dir: str, split: str = "2025-06-01 00:00:00") -> DataFrame:
    """Learn from the readings before ``split`` and predict the volume of those from then on.

    Without earlier readings nothing is predicted.
    """
    known = enriched(spark, source_dir).select("traffic_id", "timestamp", "traffic_volume", *forecast.KNOWN_BEFOREHAND)
    rows, at = stored_rows(known, "forecast-rows"), F.lit(split).cast("timestamp_ntz")
    earlier, later = rows.where(F.col("timestamp") < at), rows.where(F.col("timestamp") >= at)
    if earlier.isEmpty():
        return later.limit(0).select("traffic_id", "timestamp", "traffic_volume", F.col("traffic_volume").alias("predicted_volume"))
    return forecast.predict_volume(forecast.learn_volume(earlier), later)
