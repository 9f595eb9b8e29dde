"""Image uploads: keep JPEG and PNG files up to 5 MiB and name them uniquely under uploads/.

Files come from a table, or from a folder through Spark's ``binaryFile`` source, so any number
of them is spread over the cluster. The type comes from the leading bytes (a renamed file does not pass), the
size limit is pushed down as a filter on ``length``, and the new name is a content-and-path
hash that keeps the original extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upload limit in bytes.
MAX_IMAGE_BYTES = 5 * 1024 * 1024
# File signatures: JPEG starts FF D8 FF, PNG with its 8-byte signature.
JPEG_MAGIC = "FFD8FF"
PNG_MAGIC = "89504E470D0A1A0A"
UPLOAD_PREFIX = "uploads/"


def ingest_images(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Check the files of a folder; see ``check_images``."""
    return check_images(spark.read.format("binaryFile")
                        .option("recursiveFileLookup", str(recursive).lower()).load(folder))


def check_images(files: DataFrame) -> DataFrame:
    """A manifest of accepted and refused files, from rows (path, length, content).

    Columns: path, length, kind ('jpeg', 'png' or NULL), accepted, reason ('too_large',
    'not_image'), url (uploads/<hash>.<ext> for accepted files).
    """
    ext = F.regexp_extract("path", r"\.([^./]+)$", 1)
    # Oversized files are listed without reading their content (the length filter is
    # pushed into the file source and ``content`` is pruned).
    big = (files.filter(F.col("length") > MAX_IMAGE_BYTES)
           .select("path", "length", F.lit(None).cast("string").alias("kind"),
                   F.lit(False).alias("accepted"), F.lit("too_large").alias("reason"),
                   F.lit(None).cast("string").alias("url")))
    small = files.filter(F.col("length") <= MAX_IMAGE_BYTES)
    head = F.hex(F.substring("content", 1, 8))
    kind = (F.when(head.startswith(PNG_MAGIC), F.lit("png"))
            .when(head.startswith(JPEG_MAGIC), F.lit("jpeg")))
    digest = F.sha2(F.concat(F.col("path").cast("binary"), F.col("content")), 256)
    url = F.concat(F.lit(UPLOAD_PREFIX), digest,
                   F.when(ext != "", F.concat(F.lit("."), ext)).otherwise(F.lit("")))
    checked = small.select("path", "length", kind.alias("kind"), url.alias("_url"))
    ok = F.col("kind").isNotNull()
    small_out = checked.select("path", "length", "kind", ok.alias("accepted"),
                               F.when(~ok, F.lit("not_image")).alias("reason"),
                               F.when(ok, F.col("_url")).alias("url"))
    return small_out.unionByName(big)
