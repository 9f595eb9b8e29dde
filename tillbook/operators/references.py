"""Links between stored tables that lead nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.schemas import STORED_TABLES, TABLE_SCHEMAS
from tillbook.sources.tables import Tables

# The table whose id each column holds, in whichever table it stands.
REFERS_TO = {
    "shop_id": "shop",
    "warehouse_id": "warehouse",
    "category_id": "category",
    "product_id": "product",
    "image_id": "product_image",
    "order_id": "shop_order",
    "customer_id": "shop_customer",
    "created_by": "app_user",
    "updated_by": "app_user",
}


def _links() -> list[tuple[str, list[str]]]:
    columns = {name: [c for c in TABLE_SCHEMAS[name].names if c in REFERS_TO] for name in STORED_TABLES}
    return [(name, found) for name, found in columns.items() if found]


def dangling_references(t: Tables) -> DataFrame:
    """Ids that stored rows refer to but no row has, with the number of rows that do.

    Each table is read once for all its references. Equal ids are counted before they are
    shuffled, so an id that most rows share is one row by then; one join checks them all.
    """
    counted = None
    for name, columns in _links():
        links = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(REFERS_TO[c]).alias("target"),
                                   F.col(c).alias("missing_id")) for c in columns])
        found = (t[name].select(F.inline(links)).filter(F.col("missing_id").isNotNull())
                 .groupBy(F.lit(name).alias("table_name"), "column_name", "target", "missing_id")
                 .agg(F.count(F.lit(1)).alias("row_count")))
        counted = found if counted is None else counted.unionByName(found)
    known = None
    for target in sorted(set(REFERS_TO.values())):
        ids = t[target].select(F.lit(target).alias("target"), F.col("id").alias("missing_id"))
        known = ids if known is None else known.unionByName(ids)
    return (counted.join(known, ["target", "missing_id"], "left_anti")
            .select("table_name", "column_name", "missing_id", "row_count"))


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, {c} AS missing_id, count(*)::BIGINT AS row_count "
    f"FROM {name} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {REFERS_TO[c]}) GROUP BY {c}"
    for name, columns in _links() for c in columns)
