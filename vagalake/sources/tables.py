"""Schemas and readers for the source tables: the request log and the warehouse fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vagalake.days import ALL_DAYS, Days
from vagalake.functions.times import lake_day, partition_date_string
from vagalake.functions.values import any_of
from vagalake.sources.files import Folder
from vagalake.sources.jdbc import Warehouse

SCHEMAS = {
    "request_logs": "log_ts string, engine string, appname string, uri string, status string, "
    "request_body string, response_body_custom string, x_solr_jobids string, x_solr_numresults string, "
    "x_query_classification string, x_is_subscriber string, year string, month string, day string",
    "applies_src": "apply_id bigint, apply_datetime timestamp_ntz, usr_id bigint, vag_id bigint, "
    "origin_id bigint, device_id bigint, plan_key bigint, score double, loaded_at timestamp_ntz",
    "attempts_src": "attempt_id bigint, apply_attempt_datetime timestamp_ntz, usr_id bigint, vag_id bigint, "
    "origin_id bigint, device_id bigint, plan_key bigint, score double",
    "contacts_src": "contact_id bigint, usr_id bigint, vag_id bigint, emp_id bigint, recruiter_id bigint, "
    "contact_type_key bigint, cur_id bigint, date_key bigint, contact_ts timestamp_ntz",
    "postings_src": "vag_id bigint, emp_id bigint, activated_at timestamp_ntz, attendant_key bigint",
    "active_jobs_src": "vag_id bigint, snapshot_date_key bigint, entry_date_key bigint, "
    "activation_date_key bigint, attendant_key bigint",
    "subscription_history": "usr_id bigint, plan_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "plan_history": "plan_key bigint, plan_id bigint, user_plan string, user_plan_price double, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz",
    "dim_origin": "origin_id bigint, origin_code string, send_channel_code string, access_code string, "
    "devices array<struct<device_id: bigint, apply_device_channel: string>>",
    "dim_contact_type": "contact_type_key bigint, descricao string, origem string",
    "dim_attendant": "attendant_key bigint, organisation string",
    "dim_date": "date_key bigint, cal_date date, is_holiday boolean",
}

# Warehouse tables that grow with business volume, mapped to the ID column that partitions a full JDBC read.
FACT_IDS = {
    "applies_src": "apply_id",
    "attempts_src": "attempt_id",
    "contacts_src": "contact_id",
    "postings_src": "vag_id",
    "active_jobs_src": "vag_id",
    "subscription_history": "usr_id",
}

# Broadcast thresholds for dimensions: size in bytes for Parquet, row count for database tables.
BROADCAST_BYTES = 8 * 2**20
MAX_BROADCAST_ROWS = 100_000

# Maximum number of days in an IN-list filter on the log.
MAX_IN_LIST_DAYS = 2000


class Sources:
    """Reads source tables from ``<folder>/<name>.parquet``, either a file or an optionally partitioned directory.

    Tables available in the ``warehouse`` are read from that database instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, warehouse: Warehouse | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.warehouse = warehouse
        self._sql_names = warehouse.tables if warehouse else {}

    def table(self, name: str) -> DataFrame:
        """Read a full table."""
        if name not in self._sql_names:
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                (self.folder / f"{name}.parquet").path
            )
        if name in FACT_IDS:
            return _cast_to_declared_schema(
                name,
                self.warehouse.read_ranges(
                    self.spark, self._sql_names[name], FACT_IDS[name]
                ),
            )
        return _cast_to_declared_schema(
            name, self.warehouse.read(self.spark, self._sql_names[name])
        )

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table, with a broadcast hint if it is small enough. Larger ones use a shuffle join.

        Spark can't estimate the size of a database table, so without the hint it would shuffle the fact table.
        """
        df = self.table(name)
        if name in self._sql_names:
            should_broadcast = (
                df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
            )
        else:
            should_broadcast = (
                self.folder / f"{name}.parquet"
            ).size() <= BROADCAST_BYTES
        return F.broadcast(df) if should_broadcast else df

    def logs(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the request log for the given partition dates, or all of it by default. Other partitions are pruned."""
        logs_df = self.table("request_logs")
        if days == ALL_DAYS:
            return logs_df
        return logs_df.filter(_build_month_predicate(days) & _build_day_predicate(days))

    def log_has_day_folders(self) -> bool:
        """Return whether the log is partitioned by day."""
        return bool(
            (self.folder / "request_logs.parquet").matching("year=*/month=*/day=*")
        )

    def timed(self, name: str, time_column: str, days: Days) -> DataFrame:
        """Read the fact table rows whose ``time_column`` falls within ``days``."""
        if name in self._sql_names:
            return _cast_to_declared_schema(
                name,
                self.warehouse.read_days(
                    self.spark, self._sql_names[name], time_column, days
                ),
            )
        return self.table(name).filter(days.covers_time(F.col(time_column)))

    def booked(self, name: str, key_column: str, days: Days) -> DataFrame:
        """Read the fact table rows whose date dimension key maps to one of ``days``.

        The keys, about one per day, are collected first to enable predicate pushdown. With ``ALL_DAYS``, the full
        table is returned, including rows with unknown keys.
        """
        if days == ALL_DAYS:
            return self.table(name)
        dates_df = self.dimension("dim_date").filter(days.covers(F.col("cal_date")))
        keys = [row.date_key for row in dates_df.select("date_key").collect()]
        if name in self._sql_names:
            return _cast_to_declared_schema(
                name,
                self.warehouse.read_keys(
                    self.spark, self._sql_names[name], key_column, keys
                ),
            )
        return self.table(name).filter(
            f"{key_column} IN ({', '.join(map(str, keys))})" if keys else "false"
        )


def _build_day_predicate(days: Days) -> Column:
    """Match log rows whose partition date is in ``days``. Valid dates have one canonical format and need no parsing."""
    if len(days) <= MAX_IN_LIST_DAYS:
        return partition_date_string().isin([day.isoformat() for day in days])
    # The date expression is re-evaluated for each range bound, so run the costlier format validation once, last.
    return (
        days.covers(partition_date_string().try_cast("date")) & lake_day().isNotNull()
    )


def _build_month_predicate(days: Days) -> Column:
    """Build a coarse filter on the year and month strings, so Parquet can skip row groups in an unpartitioned log."""
    year, month = F.col("year"), F.col("month")
    return any_of(
        year.between(f"{first.year:04d}", f"{last.year:04d}")
        & ((year > f"{first.year:04d}") | (month >= f"{first.month:02d}"))
        & ((year < f"{last.year:04d}") | (month <= f"{last.month:02d}"))
        for first, last in days.coarsened().spans
    )


def _cast_to_declared_schema(name: str, df: DataFrame) -> DataFrame:
    """Cast a database table to its declared schema, normalizing type widths and column name case."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )
