"""Publishing changed tables as one new version, and exporting results as JSON.

Layout under a root folder::

    root/data/<run>/<table>.parquet   tables written by one run
    root/v000001/_manifest/           table -> path for *every* table of the version

A version is written completely (each changed table, then the manifest) before it exists
for readers: readers take the highest version whose manifest has Spark's ``_SUCCESS``
marker, and unchanged tables are inherited by path, never copied. A failed batch leaves
at most files that no reader sees; the next one takes a new folder and a new number. Of two
runs that publish the same number at once, the later one fails and can be repeated. The folder listing uses the Hadoop
FileSystem of the session, so the same code runs on HDFS, object stores or local disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import TABLE_SCHEMAS
from tillbook.sources.tables import Tables, read_table

MANIFEST = "_manifest"
# Manifest row that records which stream micro-batch produced a version.
BATCH_MARK = "_batch"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _begun_versions(spark: SparkSession, root: str) -> list[int]:
    """All version numbers taken under ``root``, finished or not, ascending."""
    if not _exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(int(name[1:]) for name in names if name.startswith("v") and name[1:].isdigit())


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose manifest is complete, ascending."""
    return [version for version in _begun_versions(spark, root)
            if _exists(spark, f"{root.rstrip('/')}/v{version:06d}/{MANIFEST}/_SUCCESS")]


def read_manifest(spark: SparkSession, root: str, version: int) -> dict[str, list[str]]:
    """table -> paths of one version (a handful of rows; appended tables have several)."""
    rows = spark.read.json(f"{root.rstrip('/')}/v{version:06d}/{MANIFEST}").collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["table"], []).append(r["path"])
    return out


def committed_batch(spark: SparkSession, root: str) -> int | None:
    """The stream batch id recorded by the latest version, if any."""
    versions = published_versions(spark, root)
    if not versions:
        return None
    marks = read_manifest(spark, root, versions[-1]).get(BATCH_MARK)
    return int(marks[0]) if marks else None


def write_tables(spark: SparkSession, root: str, changed: Mapping[str, DataFrame],
                 base: Mapping[str, list[str]] | None = None,
                 appended: Mapping[str, DataFrame] | None = None,
                 batch_id: int | None = None,
                 partition_by: Mapping[str, Sequence[str]] | None = None) -> int:
    """Publish the next version under ``root``; return its number.

    ``changed`` tables replace their previous paths; ``appended`` tables add one more path
    to the table (new rows only, nothing rewritten). ``base`` gives the paths of tables the
    batch did not touch (by default the latest version's manifest). Every table is written
    before the manifest, so the version appears all together or not at all. A table in
    ``partition_by`` gets one folder per value of the columns named there.
    """
    versions = published_versions(spark, root)
    version = max(_begun_versions(spark, root), default=0) + 1
    paths = {k: list(v) for k, v in (base.items() if base is not None else (
        read_manifest(spark, root, versions[-1]).items() if versions else []))}
    paths.pop(BATCH_MARK, None)
    folder = f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"
    appended = appended or {}
    for name, df in {**changed, **appended}.items():
        path = f"{folder}/{name}.parquet"
        df.write.mode("errorifexists").partitionBy(*(partition_by or {}).get(name, ())).parquet(path)
        paths[name] = [*paths.get(name, []), path] if name in appended else [path]
    rows = sorted((name, p) for name, ps in paths.items() for p in ps)
    if batch_id is not None:
        rows.append((BATCH_MARK, str(batch_id)))
    manifest = spark.createDataFrame(rows, "table string, path string")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/v{version:06d}/{MANIFEST}")
    return version


def read_published(spark: SparkSession, root: str, version: int | None = None) -> Tables:
    """The tables of a published version (the latest by default)."""
    versions = published_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no published version under {root}")
    chosen = versions[-1] if version is None else version
    frames = {}
    for name, paths in read_manifest(spark, root, chosen).items():
        if name == BATCH_MARK:
            continue
        parts = []
        for path in paths:
            folder, file = path.rsplit("/", 1)
            parts.append(read_table(spark, folder, file[: -len(".parquet")])
                         if name in TABLE_SCHEMAS else spark.read.parquet(path))
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        frames[name] = df
    return Tables(spark, frames)


def publish_from_location(spark: SparkSession, location: str, root: str,
                          changed: Mapping[str, DataFrame], names) -> int:
    """First version of a root: changed tables written, the rest referenced at ``location``."""
    base = {n: [f"{location.rstrip('/')}/{n}.parquet"] for n in names if n not in changed}
    return write_tables(spark, root, changed, base)


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write any result as JSON lines, nested lists and structs included."""
    df.write.mode(mode).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    return path
