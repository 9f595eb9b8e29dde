"""Reading the stored tables with declared types (and validating them)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillbook.schemas import (
    ID_TABLES,
    OPTIONAL_TABLES,
    REQUIRED_COLUMNS,
    STORED_TABLES,
    TABLE_SCHEMAS,
)


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table with its declared schema; columns the schema does not name are not read."""
    schema = TABLE_SCHEMAS[name]
    path = table_path(location, name, fmt)
    try:
        df = spark.read.format(fmt).load(path)
    except AnalysisException:
        if name in OPTIONAL_TABLES:
            return spark.createDataFrame([], schema)
        raise
    # Select and cast to the declared types; Catalyst prunes this projection into the scan.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """A bundle of table DataFrames, read lazily from one location.

    ``Tables.read(spark, location)`` gives attribute access (``t.shop_order``); operators
    that change tables return a new bundle through :meth:`replace`, never mutating in place.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 location: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def read(cls, spark: SparkSession, location: str, fmt: str = "parquet") -> "Tables":
        return cls(spark, location=location, fmt=fmt)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.location is None:
                if name in TABLE_SCHEMAS:
                    return self.spark.createDataFrame([], TABLE_SCHEMAS[name])
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.location, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = {**self._frames, **frames}
        return Tables(self.spark, merged, self.location, self.fmt)

    def names(self) -> list[str]:
        return list(self._frames)


def _required_null(name: str) -> Column:
    cols = REQUIRED_COLUMNS[name]
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def validate_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split a table into (kept, quarantine).

    A row is bad when a required column is NULL or its id occurs more than once (every copy
    is bad). The quarantine carries ``table_name`` and ``reason``. Counting copies is one
    shuffle on ``id`` with a window, so no id group is ever collected.
    """
    from pyspark.sql import Window

    flagged = df.withColumn("_null_bad", _required_null(name))
    if name in ID_TABLES:
        copies = F.count(F.lit(1)).over(Window.partitionBy("id"))
        flagged = flagged.withColumn("_dup_bad", F.col("id").isNotNull() & (copies > 1))
    else:
        flagged = flagged.withColumn("_dup_bad", F.lit(False))
    reason = (F.when(F.col("_null_bad"), F.lit("missing_required"))
              .when(F.col("_dup_bad"), F.lit("duplicate_id")))
    flagged = flagged.withColumn("_reason", reason)
    kept = flagged.filter(F.col("_reason").isNull()).drop("_null_bad", "_dup_bad", "_reason")
    quarantine = (flagged.filter(F.col("_reason").isNotNull())
                  .select(F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
                          F.to_json(F.struct(*df.columns)).alias("row")))
    return kept, quarantine


def table_health(df: DataFrame, name: str) -> DataFrame:
    """rows_read, rows_bad, rows_kept for one table, as one aggregated row.

    Duplicate ids are found by a partial + final aggregate on ``id`` (map-side combine),
    which is cheaper than a window over the whole table.
    """
    null_bad = _required_null(name).cast("long")
    if name in ID_TABLES:
        per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum(null_bad).alias("null_bad"))
        bad = F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(
            F.col("null_bad"))
        out = per_id.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_read"),
                         F.coalesce(F.sum(bad), F.lit(0)).alias("rows_bad"))
    else:
        out = df.agg(F.count(F.lit(1)).alias("rows_read"),
                     F.coalesce(F.sum(null_bad), F.lit(0)).alias("rows_bad"))
    return out.select(F.lit(name).alias("table_name"),
                      F.col("rows_read").cast("long").alias("rows_read"),
                      F.col("rows_bad").cast("long").alias("rows_bad"),
                      (F.col("rows_read") - F.col("rows_bad")).cast("long").alias("rows_kept"))


def read_tables(spark: SparkSession, location: str, names: Iterable[str] = STORED_TABLES,
                fmt: str = "parquet") -> tuple[Tables, DataFrame, DataFrame]:
    """Read the stored tables, returning (validated tables, health report, quarantine).

    Fails with AnalysisException when a table is missing at ``location``.
    """
    kept: dict[str, DataFrame] = {}
    health: list[DataFrame] = []
    quarantine: list[DataFrame] = []
    for name in names:
        raw = read_table(spark, location, name, fmt)
        good, bad = validate_table(raw, name)
        kept[name] = good
        quarantine.append(bad)
        health.append(table_health(raw, name))
    report = health[0]
    for h in health[1:]:
        report = report.unionByName(h)
    bad_rows = quarantine[0]
    for q in quarantine[1:]:
        bad_rows = bad_rows.unionByName(q)
    return Tables(spark, kept, location, fmt), report, bad_rows


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    num_partitions: int = 64, source_name: str | None = None) -> DataFrame:
    """One table from a live database over JDBC, split into ``num_partitions`` id ranges.

    Link tables without an id of their own are split by their first column. The bounds come
    from one small aggregate query; each task then reads its own range, so the table is never
    pulled through a single connection. Columns are cast to the declared types. ``source_name`` is the table's name in the database, if different.
    """
    schema = TABLE_SCHEMAS[name]
    db_table = source_name or name
    split = "id" if "id" in schema.names else schema.names[0]
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({split}) AS lo, MAX({split}) AS hi FROM {db_table}) b",
                              properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    df = spark.read.jdbc(url, db_table, column=split, lowerBound=int(bounds["lo"]),
                         upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                         properties=properties)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _duckdb_health_sql() -> str:
    parts = []
    for name in STORED_TABLES:
        nulls = " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS[name])
        if name in ID_TABLES:
            bad = (f"count(*) FILTER (WHERE ({nulls}) OR id IN "
                   f"(SELECT id FROM {name} GROUP BY id HAVING count(*) > 1))")
        else:
            bad = f"count(*) FILTER (WHERE {nulls})"
        parts.append(f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows_read, "
                     f"{bad}::BIGINT AS rows_bad, (count(*) - {bad})::BIGINT AS rows_kept "
                     f"FROM {name}")
    return " UNION ALL ".join(parts)


# Reference SQL for the per-table health report of ``read_tables``.
TABLE_HEALTH_SQL = _duckdb_health_sql()
