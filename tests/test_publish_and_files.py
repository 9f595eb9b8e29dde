"""Publishing, JSON export and image ingest: exact round trips on data the tests build."""

from __future__ import annotations

import os

from tests.oracle import spark_rows
from tillbook.sources import publish
from tillbook.sources.images import MAX_IMAGE_BYTES, ingest_images
from tillbook.sources.tables import Tables


def test_publish_versions_and_inherit_unchanged_tables(spark, sf0001, scratch_dir):
    t = Tables.read(spark, sf0001)
    root = os.path.join(scratch_dir, "pub")
    lots = t.stock_lot.limit(10)
    v1 = publish.publish_from_location(spark, sf0001, root, {"stock_lot": lots}, ["shop", "stock_lot"])
    assert v1 == 1
    got = publish.read_published(spark, root)
    assert spark_rows(got.stock_lot) == spark_rows(lots)
    assert spark_rows(got.shop) == spark_rows(t.shop)
    extra = t.shop_order.limit(3)
    v2 = publish.write_tables(spark, root, {}, appended={"shop_order": extra})
    assert v2 == 2
    again = publish.read_published(spark, root)
    assert spark_rows(again.shop_order) == spark_rows(extra)
    assert spark_rows(publish.read_published(spark, root, 1).stock_lot) == spark_rows(lots)


def test_unfinished_version_is_invisible(spark, sf0001, scratch_dir):
    t = Tables.read(spark, sf0001)
    root = os.path.join(scratch_dir, "pub")
    publish.publish_from_location(spark, sf0001, root, {"shop": t.shop}, ["shop"])
    # A second version whose manifest was never written, as if the batch died midway.
    t.shop.limit(1).write.parquet(os.path.join(root, "v000002", "shop.parquet"))
    assert publish.published_versions(spark, root) == [1]
    assert publish.read_published(spark, root).shop.count() == t.shop.count()


def test_ingest_images_by_signature_and_size(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "uploads")
    os.makedirs(folder)
    # Made-up files: two real signatures, a renamed text file, and an oversized JPEG.
    files = {
        "a.JPG": b"\xff\xd8\xff\xe0" + b"0" * 100,
        "b.png": b"\x89PNG\r\n\x1a\n" + b"1" * 100,
        "c.png": b"not an image at all",
        "d.jpg": b"\xff\xd8\xff\xe0" + b"2" * (MAX_IMAGE_BYTES + 1),
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    rows = {os.path.basename(r["path"]): r for r in ingest_images(spark, folder).collect()}
    assert rows["a.JPG"]["accepted"] and rows["a.JPG"]["url"].endswith(".JPG")
    assert rows["a.JPG"]["url"].startswith("uploads/")
    assert rows["b.png"]["kind"] == "png" and rows["b.png"]["accepted"]
    assert rows["c.png"]["reason"] == "not_image" and rows["c.png"]["url"] is None
    assert rows["d.jpg"]["reason"] == "too_large"
    assert rows["a.JPG"]["url"] != rows["b.png"]["url"]


def test_uploaded_files(spark, sf0001):
    from tillbook import jobs
    rows = {int(r["path"].split("/")[0]): r for r in jobs.ingest_images(spark, sf0001).collect()}
    uploads = spark.read.parquet(f"{sf0001}/upload_file.parquet").collect()
    assert len(rows) == len(uploads)
    for upload in uploads:
        content = bytes(upload["content"])
        image = content.startswith((b"\xff\xd8\xff", b"\x89PNG\r\n\x1a\n"))
        assert rows[upload["id"]]["accepted"] == (image and len(content) <= MAX_IMAGE_BYTES)
    urls = [r["url"] for r in rows.values() if r["accepted"]]
    assert len(set(urls)) == len(urls) > 0


def test_quarantine_lists_every_bad_row(spark, odd):
    from tillbook.sources.tables import read_tables
    _, health, quarantine = read_tables(spark, odd)
    bad = {r["table_name"]: r["rows_bad"] for r in health.collect()}
    got = {r["table_name"]: r["count"] for r in quarantine.groupBy("table_name").count().collect()}
    assert {k: v for k, v in bad.items() if v} == got
