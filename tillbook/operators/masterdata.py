"""Master data: shops, customers, products, users, and generic row inserts/updates/deletes.

Within a batch the last valid update to a key wins and the first valid insert of a unique
key wins, as if the requests had run one at a time in (received_at, request_id) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.region import (
    CENTRAL_PROVINCES,
    NORTH_PROVINCES,
    SOUTH_PROVINCES,
    classify_region,
)
from tillbook.functions.text import blank_to_null, empty_to_null, is_blank, is_blank_id
from tillbook.functions.values import STAFF_ROLE
from tillbook.operators.changes import (
    ChangeSet,
    apply_updates,
    first_failing,
    first_of_key,
    last_wins,
    new_ids,
    rejects_of,
)
from tillbook.schemas import MONEY, TABLE_SCHEMAS, WEIGHT
from tillbook.sources.requests import RequestLog, duckdb_kind_sql
from tillbook.sources.tables import Tables

DEFAULT_SHOP_STATUS = "active"

# Product codes: 11 decimal digits, first digit not 0, at most this many candidates each.
CODE_TRIES = 5
CODE_LOW = 10_000_000_000
CODE_SPAN = 90_000_000_000 // CODE_TRIES
# Multiplier and offset of the affine permutation that spreads request ids over a try's range;
# the multiplier shares no factor with CODE_SPAN (2^10 * 3^2 * 5^9).
CODE_MULTIPLIER = 7919 * 7927
CODE_OFFSET = 1_234_567_891


def _as_table(df: DataFrame, table: str) -> DataFrame:
    cols = []
    for f in TABLE_SCHEMAS[table].fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _shop_fields_missing() -> Column:
    return (is_blank("name") | is_blank("province") | is_blank("district") | is_blank("ward")
            | is_blank("address_detail"))


def _shop_derived() -> list[Column]:
    return [
        classify_region("province").alias("region"),
        F.concat_ws(", ", "address_detail", "ward", "district", "province").alias("address"),
        F.when(is_blank("status"), F.lit(DEFAULT_SHOP_STATUS)).otherwise(F.col("status"))
        .alias("status"),
    ]


def classify_region_inputs(t: Tables, log: RequestLog) -> DataFrame:
    """Region of every stored shop and of every province in shop requests."""
    shops = t.shop.select(F.lit("shop").alias("source"), "id", "province")
    reqs = [log.kind(k).select(F.lit("request").alias("source"),
                               F.col("request_id").alias("id"), "province")
            for k in ("shop_new", "shop_update")]
    out = shops.unionByName(reqs[0]).unionByName(reqs[1])
    return out.select("source", "id", "province", classify_region("province").alias("region"))


def load_shops(t: Tables, log: RequestLog) -> ChangeSet:
    """Create shops with derived region, full address and default status."""
    reqs = log.kind("shop_new")
    checked = reqs.withColumn("reason", first_failing([(_shop_fields_missing(), "missing_field")]))
    checked = checked.select("*", *_shop_derived()[:2],
                             _shop_derived()[2].alias("new_status"))
    ok = new_ids(checked.filter(F.col("reason").isNull()), t.shop, "id", "shop_id")
    new_shops = _as_table(ok.select(F.col("shop_id").alias("id"), "name", "address", "phone",
                                    "region", F.col("new_status").alias("status"), "province",
                                    "district", "ward", "address_detail"), "shop")
    result = (checked.join(ok.select("request_id", "shop_id"), "request_id", "left")
              .select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                      "shop_id",
                      *[F.when(F.col("reason").isNull(), F.col(c)).alias(c)
                        for c in ("region", "address")],
                      F.when(F.col("reason").isNull(), F.col("new_status")).alias("status")))
    return ChangeSet(result, {"shop": t.shop.unionByName(new_shops)}, rejects_of(checked),
                     {"shop": new_shops})


def update_shops(t: Tables, log: RequestLog) -> ChangeSet:
    """Update known shops with the same derivations; an omitted status resets to active."""
    reqs = log.kind("shop_update").withColumnRenamed("id", "shop_id")
    known = t.shop.select(F.col("id").alias("shop_id"), F.lit(True).alias("_shop"))
    checked = reqs.join(known, "shop_id", "left")
    checked = checked.withColumn("reason", first_failing([
        (_shop_fields_missing(), "missing_field"), (F.col("_shop").isNull(), "unknown_shop")]))
    checked = checked.select(*[c for c in checked.columns if c != "status"], *_shop_derived())
    values = ["name", "address", "phone", "region", "status", "province", "district", "ward",
              "address_detail"]
    winners = last_wins(checked.filter(F.col("reason").isNull()), ["shop_id"], values)
    shops = apply_updates(t.shop, winners, "shop_id", values)
    after = shops.select(F.col("id").alias("shop_id"), F.col("region").alias("_region"),
                         F.col("address").alias("_address"), F.col("status").alias("_status"))
    result = (checked.join(after, "shop_id", "left")
              .select("request_id", "shop_id", F.col("reason").isNull().alias("accepted"),
                      "reason",
                      *[F.when(F.col("reason").isNull(), F.col(f"_{c}")).alias(c)
                        for c in ("region", "address", "status")]))
    return ChangeSet(result, {"shop": shops}, rejects_of(checked))


def _strict_phone(col: str = "phone") -> Column:
    # Exactly ten ASCII digits; \z (not $) so a trailing newline does not pass.
    return F.col(col).rlike(r"\A[0-9]{10}\z")


def resolve_customers(t: Tables, log: RequestLog, strict_phone: bool = True) -> ChangeSet:
    """The customer with the request's phone, created on first sight."""
    reqs = log.kind("customer_resolve")
    checks = [(is_blank("name") | is_blank("phone"), "missing_field")]
    if strict_phone:
        checks.append((~_strict_phone(), "bad_phone"))
    checked = reqs.withColumn("reason", first_failing(checks))
    existing = t.shop_customer.groupBy("phone").agg(F.min("id").alias("_existing_id"))
    ok = checked.filter(F.col("reason").isNull()).join(existing, "phone", "left")
    ok = first_of_key(ok, ["phone"])
    creators = new_ids(ok.filter(F.col("_existing_id").isNull() & F.col("is_first")),
                       t.shop_customer, "id", "_new_id")
    phone_ids = creators.select("phone", "_new_id")
    ok = (ok.join(phone_ids, "phone", "left")
          .withColumn("customer_id", F.coalesce("_existing_id", "_new_id"))
          .withColumn("created", F.col("_existing_id").isNull() & F.col("is_first")))
    new_customers = _as_table(creators.select(F.col("_new_id").alias("id"), "name", "phone",
                                              F.col("received_at").alias("created_at")),
                              "shop_customer")
    result = (checked.join(ok.select("request_id", "customer_id", "created"), "request_id", "left")
              .select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                      "customer_id", "created"))
    return ChangeSet(result, {"shop_customer": t.shop_customer.unionByName(new_customers)},
                     rejects_of(checked), {"shop_customer": new_customers})


def load_customers(t: Tables, log: RequestLog) -> ChangeSet:
    """Register customers; a phone already in use (stored or earlier in batch) is refused."""
    reqs = log.kind("customer_new")
    used = t.shop_customer.select("phone").distinct().withColumn("_used", F.lit(True))
    checked = reqs.join(used, "phone", "left").withColumn("reason", first_failing([
        (is_blank("name") | is_blank("phone"), "missing_field"),
        (F.col("_used").isNotNull(), "phone_in_use"),
    ]))
    # Among valid requests of one phone only the first is accepted.
    valid = first_of_key(checked.filter(F.col("reason").isNull()), ["phone"], "_first_valid")
    checked = (checked.join(valid.select("request_id", "_first_valid"), "request_id", "left")
               .withColumn("reason", F.when(F.col("reason").isNull() & ~F.col("_first_valid"),
                                            F.lit("phone_in_use")).otherwise(F.col("reason"))))
    ok = new_ids(checked.filter(F.col("reason").isNull()), t.shop_customer, "id", "customer_id")
    new_customers = _as_table(ok.select(F.col("customer_id").alias("id"), "name", "phone",
                                        F.col("received_at").alias("created_at")), "shop_customer")
    result = (checked.join(ok.select("request_id", "customer_id"), "request_id", "left")
              .select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                      "customer_id"))
    return ChangeSet(result, {"shop_customer": t.shop_customer.unionByName(new_customers)},
                     rejects_of(checked), {"shop_customer": new_customers})


def assign_product_codes(t: Tables, requests: DataFrame) -> DataFrame:
    """(request_id, code, reason): an unused 11-digit code per request, or 'no_code'.

    Candidate i of a request lies in the i-th of five disjoint ranges and is an affine
    permutation of its request_id there. Two requests never share a candidate, in one batch
    or in different ones (as long as their ids are less than a range apart), so codes last as
    long as ids do, and every job gives a request the same code. Each request's five
    candidates are anti-joined with the stored codes and the first free one is kept.
    """
    asked = requests.select("request_id")
    tries = F.sequence(F.lit(0), F.lit(CODE_TRIES - 1))
    cands = asked.select("request_id", F.explode(tries).alias("_try"))
    spread = F.pmod(F.pmod("request_id", F.lit(CODE_SPAN)) * F.lit(CODE_MULTIPLIER) + F.lit(CODE_OFFSET),
                    F.lit(CODE_SPAN))
    cands = cands.withColumn(
        "code", (F.lit(CODE_LOW) + F.col("_try") * F.lit(CODE_SPAN) + spread).cast("string"))
    free = cands.join(t.product.select("code").distinct(), "code", "left_anti")
    first_free = free.groupBy("request_id").agg(F.min_by("code", "_try").alias("code"))
    return (asked.join(first_free, "request_id", "left")
            .select("request_id", "code",
                    F.when(F.col("code").isNull(), F.lit("no_code")).alias("reason")))


def load_products(t: Tables, log: RequestLog) -> ChangeSet:
    """Create products with a fresh code and their first image."""
    reqs = log.kind("product_new")
    checked = reqs.withColumn("reason", first_failing([
        (is_blank("name") | F.col("price").isNull() | (F.col("price") == 0) | is_blank("image"),
         "missing_field")]))
    codes = assign_product_codes(t, checked.filter(F.col("reason").isNull()))
    checked = (checked.join(codes.withColumnRenamed("reason", "_code_reason"), "request_id", "left")
               .withColumn("reason", F.coalesce("reason", "_code_reason")))
    ok = new_ids(checked.filter(F.col("reason").isNull()), t.product, "id", "product_id")
    ok = new_ids(ok, t.product_image, "id", "image_id")
    products = _as_table(ok.select(
        F.col("product_id").alias("id"), "code", "name",
        empty_to_null("description").alias("description"), "price",
        blank_to_null("sale_price").cast(MONEY).alias("sale_price"),
        blank_to_null("weight").cast(WEIGHT).alias("weight"), empty_to_null("unit").alias("unit"),
        F.col("user_id").alias("created_by"), F.col("user_id").alias("updated_by"),
        F.col("received_at").alias("created_at")), "product")
    images = _as_table(ok.select(F.col("image_id").alias("id"), F.lit(None).alias("name"),
                                 F.concat(F.lit("uploads/"), F.col("image")).alias("url"),
                                 "product_id", F.col("received_at").alias("created_at")),
                       "product_image")
    result = (checked.join(ok.select("request_id", "product_id"), "request_id", "left")
              .select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                      "product_id",
                      F.when(F.col("reason").isNull(), F.col("price")).alias("price"),
                      F.when(F.col("reason").isNull(), blank_to_null("sale_price").cast(MONEY))
                      .alias("sale_price"),
                      F.when(F.col("reason").isNull(), F.concat(F.lit("uploads/"), F.col("image")))
                      .alias("image_url")))
    return ChangeSet(result, {"product": t.product.unionByName(products),
                              "product_image": t.product_image.unionByName(images)},
                     rejects_of(checked), {"product": products, "product_image": images})


def checked_product_updates(t: Tables, log: RequestLog) -> DataFrame:
    """Requests to overwrite product fields, with the reason for which one is refused."""
    reqs = log.kind("product_update").withColumnRenamed("id", "product_id")
    known = t.product.select(F.col("id").alias("product_id"), F.lit(True).alias("_prod"))
    checked = reqs.join(known, "product_id", "left").withColumn("reason", first_failing([
        (is_blank("name") | F.col("price").isNull() | (F.col("price") == 0), "missing_field"),
        (F.col("_prod").isNull(), "unknown_product")]))
    return checked.select(
        "request_id", "received_at", "product_id", "reason", "name", "price",
        empty_to_null("description").alias("description"),
        blank_to_null("sale_price").cast(MONEY).alias("sale_price"),
        blank_to_null("weight").cast(WEIGHT).alias("weight"), empty_to_null("unit").alias("unit"),
        F.col("user_id").alias("updated_by"))


def update_products(t: Tables, log: RequestLog) -> ChangeSet:
    """Overwrite product fields; omitted optional fields become NULL; last accepted wins."""
    checked = checked_product_updates(t, log)
    values = ["name", "price", "description", "sale_price", "weight", "unit", "updated_by"]
    winners = last_wins(checked.filter(F.col("reason").isNull()), ["product_id"], values)
    products = apply_updates(t.product, winners, "product_id", values)
    after = products.select(F.col("id").alias("product_id"), F.col("name").alias("_name"),
                            F.col("price").alias("_price"), F.col("sale_price").alias("_sale"))
    ok = F.col("reason").isNull()
    result = (checked.join(after, "product_id", "left")
              .select("request_id", "product_id", ok.alias("accepted"), "reason",
                      F.when(ok, F.col("_name")).alias("name"),
                      F.when(ok, F.col("_price")).alias("price"),
                      F.when(ok, F.col("_sale")).alias("sale_price")))
    return ChangeSet(result, {"product": products}, rejects_of(checked))


def delete_products(t: Tables, log: RequestLog) -> ChangeSet:
    """Delete products holding no net stock, with their images and category links."""
    reqs = log.kind("product_delete").withColumnRenamed("id", "product_id")
    known = t.product.select(F.col("id").alias("product_id"), F.lit(True).alias("_prod"))
    stock = t.stock_lot.groupBy("product_id").agg(F.sum("quantity").alias("_net"))
    checked = first_of_key(reqs.join(known, "product_id", "left").join(stock, "product_id", "left"),
                           ["product_id"])
    checked = checked.withColumn("reason", first_failing([
        (F.col("_prod").isNull(), "unknown_product"),
        (F.coalesce(F.col("_net"), F.lit(0)) > 0, "has_stock"),
        (~F.col("is_first"), "unknown_product"),
    ]))
    gone = checked.filter(F.col("reason").isNull()).select("product_id")
    changed = {
        "product": t.product.join(gone.withColumnRenamed("product_id", "id"), "id", "left_anti"),
        "product_image": t.product_image.join(gone, "product_id", "left_anti"),
        "product_category": t.product_category.join(gone, "product_id", "left_anti"),
    }
    result = checked.select("request_id", "product_id", F.col("reason").isNull().alias("accepted"),
                            "reason")
    return ChangeSet(result, changed, rejects_of(checked))


def load_users(t: Tables, log: RequestLog) -> ChangeSet:
    """Register users: staff need a shop, other roles get none, phones must be unused."""
    reqs = log.kind("user_new")
    used = t.app_user.select("phone").distinct().withColumn("_used", F.lit(True))
    checked = reqs.join(used, "phone", "left").withColumn("reason", first_failing([
        (is_blank("name") | is_blank("phone") | is_blank("role"), "missing_field"),
        ((F.col("role") == F.lit(STAFF_ROLE)) & is_blank_id("shop_id"), "no_shop"),
        (F.col("_used").isNotNull(), "phone_in_use"),
    ]))
    valid = first_of_key(checked.filter(F.col("reason").isNull()), ["phone"], "_first_valid")
    checked = (checked.join(valid.select("request_id", "_first_valid"), "request_id", "left")
               .withColumn("reason", F.when(F.col("reason").isNull() & ~F.col("_first_valid"),
                                            F.lit("phone_in_use")).otherwise(F.col("reason"))))
    ok = new_ids(checked.filter(F.col("reason").isNull()), t.app_user, "id", "new_user_id")
    ok = ok.withColumn("new_shop_id", F.when(F.col("role") == F.lit(STAFF_ROLE), F.col("shop_id")))
    users = _as_table(ok.select(F.col("new_user_id").alias("id"), "name", "phone", "role",
                                F.col("new_shop_id").alias("shop_id")), "app_user")
    result = (checked.join(ok.select("request_id", "new_user_id", "new_shop_id"), "request_id", "left")
              .select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                      F.col("new_user_id").alias("user_id"), F.col("new_shop_id").alias("shop_id")))
    return ChangeSet(result, {"app_user": t.app_user.unionByName(users)}, rejects_of(checked),
                     {"app_user": users})


def _staff_ids(t: Tables) -> DataFrame:
    return (t.app_user.filter(F.col("role") == F.lit(STAFF_ROLE))
            .select(F.col("id").alias("target_id"), F.lit(True).alias("_staff")).distinct())


def update_staff(t: Tables, log: RequestLog) -> ChangeSet:
    """Set name, phone and shop of staff users; last accepted request per user wins."""
    reqs = log.kind("staff_update").withColumnRenamed("id", "target_id")
    checked = reqs.join(_staff_ids(t), "target_id", "left").withColumn("reason", first_failing([
        (is_blank("name") | is_blank("phone") | is_blank_id("shop_id"), "missing_field"),
        (F.col("_staff").isNull(), "not_staff")]))
    values = ["name", "phone", "shop_id"]
    winners = last_wins(checked.filter(F.col("reason").isNull()), ["target_id"], values)
    users = apply_updates(t.app_user, winners, "target_id", values)
    after = users.select(F.col("id").alias("target_id"), F.col("name").alias("_name"),
                         F.col("shop_id").alias("_shop")).dropDuplicates(["target_id"])
    ok = F.col("reason").isNull()
    result = (checked.join(after, "target_id", "left")
              .select("request_id", "target_id", ok.alias("accepted"), "reason",
                      F.when(ok, F.col("_name")).alias("name"),
                      F.when(ok, F.col("_shop")).alias("shop_id")))
    return ChangeSet(result, {"app_user": users}, rejects_of(checked))


def delete_staff(t: Tables, log: RequestLog) -> ChangeSet:
    """Delete staff users; others, and users already deleted in the batch, are refused."""
    reqs = log.kind("staff_delete").withColumnRenamed("id", "target_id")
    checked = first_of_key(reqs.join(_staff_ids(t), "target_id", "left"), ["target_id"])
    checked = checked.withColumn("reason", first_failing([
        (F.col("_staff").isNull() | ~F.col("is_first"), "not_staff")]))
    gone = checked.filter(F.col("reason").isNull()).select(F.col("target_id").alias("id"))
    users = t.app_user.join(gone, "id", "left_anti")
    result = checked.select("request_id", "target_id", F.col("reason").isNull().alias("accepted"),
                            "reason")
    return ChangeSet(result, {"app_user": users}, rejects_of(checked))


# Generic inserts, updates and deletes ------------------------------------------------------

APPEND_TARGETS = ("warehouse", "category", "product_image")
UPDATE_FIELDS = {"shop_customer": ("name", "phone"), "warehouse": ("name",),
                 "category": ("name", "warehouse_id"), "product_image": ("name", "url")}
DELETE_TARGETS = ("shop_customer", "shop", "warehouse", "category", "product_image")


def append_rows(t: Tables, rows: DataFrame) -> ChangeSet:
    """Insert warehouses, categories (name and warehouse required) or images.

    ``rows``: request_id, target, name, shop_id, warehouse_id, url, product_id; processed in
    request_id order, ids per target after that table's maximum.
    """
    checked = rows.withColumn("reason", first_failing([
        ((F.col("target") == F.lit("category")) & (is_blank("name") | is_blank_id("warehouse_id")),
         "missing_field"),
        (~F.col("target").isin(*APPEND_TARGETS), "unknown_target")]))
    results, changed = [], {}
    for target in APPEND_TARGETS:
        part = checked.filter((F.col("target") == F.lit(target)) & F.col("reason").isNull())
        ids = new_ids(part, t[target], "id", "new_id", order=("request_id",),
                      bucket=F.floor(F.col("request_id") / F.lit(1 << 20)))
        results.append(ids.select("request_id", "new_id"))
        changed[target] = t[target].unionByName(
            _as_table(ids.withColumn("id", F.col("new_id")), target))
    new = results[0].unionByName(results[1]).unionByName(results[2])
    result = (checked.join(new, "request_id", "left")
              .select("request_id", "target", F.col("reason").isNull().alias("accepted"), "reason",
                      "new_id"))
    return ChangeSet(result, changed, rejects_of(checked))


def update_rows(t: Tables, rows: DataFrame) -> ChangeSet:
    """Overwrite fields of customers, warehouses, categories or images; unknown ids do nothing.

    ``rows``: request_id, target, id, name, phone, warehouse_id, url. Per (target, id) the
    largest request_id wins; values are taken as sent, NULL included.
    """
    results, changed = [], {}
    for target, fields in UPDATE_FIELDS.items():
        part = rows.filter(F.col("target") == F.lit(target))
        known = t[target].select("id", F.lit(True).alias("_known")).distinct()
        part = part.join(known, "id", "left")
        winners = (part.filter(F.col("_known").isNotNull())
                   .groupBy("id").agg(F.max_by(F.struct(*[F.col(f) for f in fields],
                                                        F.col("request_id").alias("_rid")),
                                               F.col("request_id")).alias("_v"))
                   .select("id", *[F.col(f"_v.{f}").alias(f) for f in fields],
                           F.col("_v._rid").alias("_winner")))
        changed[target] = apply_updates(t[target], winners, "id", list(fields))
        results.append(part.join(winners.select("id", "_winner"), "id", "left")
                       .select("request_id", "target", "id",
                               F.col("_known").isNotNull().alias("matched"),
                               F.coalesce(F.col("_winner") == F.col("request_id"), F.lit(False))
                               .alias("applied")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return ChangeSet(out, changed, None)


def delete_rows(t: Tables, pairs: DataFrame) -> ChangeSet:
    """Delete rows by (target, id) with no guard or cascade."""
    distinct_pairs = pairs.select("target", F.col("id").cast("long").alias("id")).distinct()
    results, changed = [], {}
    for target in DELETE_TARGETS:
        ids = distinct_pairs.filter(F.col("target") == F.lit(target))
        known = t[target].select("id", F.lit(True).alias("_known")).distinct()
        results.append(ids.join(known, "id", "left")
                       .select("target", "id", F.col("_known").isNotNull().alias("deleted")))
        changed[target] = t[target].join(ids.select("id"), "id", "left_anti")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return ChangeSet(out, changed, None)


# Reference SQL (DuckDB, views named like the tables) ---------------------------------------

def _region_case(col: str) -> str:
    def quoted(values):
        return ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    cleaned = (f"regexp_replace(regexp_replace({col}, '^(Tỉnh|Thành phố|TP)\\s*', '', 'i'), "
               "'^\\s+|\\s+$', '', 'g')")
    return (f"CASE WHEN {cleaned} IN ({quoted(NORTH_PROVINCES)}) THEN 'bac' "
            f"WHEN {cleaned} IN ({quoted(CENTRAL_PROVINCES)}) THEN 'trung' "
            f"WHEN {cleaned} IN ({quoted(SOUTH_PROVINCES)}) THEN 'nam' ELSE 'khac' END")


CLASSIFY_REGION_SQL = """
WITH x AS (SELECT 'shop' AS source, id, province FROM shop
           UNION ALL SELECT 'request', request_id, province FROM (""" + duckdb_kind_sql("shop_new") + """)
           UNION ALL SELECT 'request', request_id, province FROM (""" + duckdb_kind_sql("shop_update") + """))
SELECT source, id, province, """ + _region_case("province") + """ AS region FROM x
"""

DELETE_STAFF_SQL = """
WITH req AS (""" + duckdb_kind_sql("staff_delete") + """),
c AS (SELECT req.request_id, req.id, s.id IS NOT NULL AS staff,
             row_number() OVER (PARTITION BY req.id ORDER BY req.received_at, req.request_id) = 1
               AS first
      FROM req LEFT JOIN (SELECT DISTINCT id FROM app_user WHERE role = 'staff') s ON s.id = req.id)
SELECT request_id, id AS target_id, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE WHEN NOT staff OR NOT first THEN 'not_staff' END AS reason FROM c)
"""

UPDATE_STAFF_SQL = """
WITH req AS (""" + duckdb_kind_sql("staff_update") + """),
c AS (SELECT req.*, CASE WHEN req.name IS NULL OR req.name = '' OR req.phone IS NULL
                              OR req.phone = '' OR coalesce(req.shop_id, 0) = 0 THEN 'missing_field'
                         WHEN s.id IS NULL THEN 'not_staff' END AS reason
      FROM req LEFT JOIN (SELECT DISTINCT id FROM app_user WHERE role = 'staff') s ON s.id = req.id),
w AS (SELECT id, name, shop_id FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, request_id DESC) rn
        FROM c WHERE reason IS NULL) WHERE rn = 1)
SELECT c.request_id, c.id AS target_id, c.reason IS NULL AS accepted, c.reason,
       CASE WHEN c.reason IS NULL THEN w.name END AS name,
       CASE WHEN c.reason IS NULL THEN w.shop_id END AS shop_id
FROM c LEFT JOIN w ON w.id = c.id
"""

LOAD_CUSTOMERS_SQL = """
WITH req AS (""" + duckdb_kind_sql("customer_new") + """),
c AS (SELECT req.*, CASE WHEN name IS NULL OR name = '' OR phone IS NULL OR phone = ''
                         THEN 'missing_field'
                         WHEN phone IN (SELECT phone FROM shop_customer WHERE phone IS NOT NULL)
                         THEN 'phone_in_use' END AS r0 FROM req),
d AS (SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (
                     PARTITION BY phone, r0 IS NULL ORDER BY received_at, request_id) > 1
                     THEN 'phone_in_use' ELSE r0 END AS reason FROM c)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN coalesce((SELECT max(id) FROM shop_customer), 0)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY received_at, request_id)
       END AS customer_id
FROM d
"""

RESOLVE_CUSTOMERS_SQL = """
WITH req AS (""" + duckdb_kind_sql("customer_resolve") + """),
c AS (SELECT req.*, CASE WHEN name IS NULL OR name = '' OR phone IS NULL OR phone = ''
                         THEN 'missing_field'
                         WHEN NOT regexp_full_match(phone, '[0-9]{10}') THEN 'bad_phone' END AS reason
      FROM req),
e AS (SELECT phone, min(id) AS eid FROM shop_customer GROUP BY phone),
a AS (SELECT c.request_id, c.received_at, c.phone, e.eid,
             row_number() OVER (PARTITION BY c.phone ORDER BY c.received_at, c.request_id) = 1
               AS first
      FROM c LEFT JOIN e ON e.phone = c.phone WHERE c.reason IS NULL),
n AS (SELECT phone, coalesce((SELECT max(id) FROM shop_customer), 0)
                   + row_number() OVER (ORDER BY received_at, request_id) AS nid
      FROM a WHERE eid IS NULL AND first)
SELECT c.request_id, c.reason IS NULL AS accepted, c.reason,
       coalesce(a.eid, n.nid) AS customer_id,
       CASE WHEN c.reason IS NULL THEN a.eid IS NULL AND a.first END AS created
FROM c LEFT JOIN a ON a.request_id = c.request_id LEFT JOIN n ON n.phone = a.phone
"""

_SHOP_MISSING_SQL = """(name IS NULL OR name = '' OR province IS NULL OR province = ''
     OR district IS NULL OR district = '' OR ward IS NULL OR ward = ''
     OR address_detail IS NULL OR address_detail = '')"""

LOAD_SHOPS_SQL = """
WITH req AS (""" + duckdb_kind_sql("shop_new") + """),
c AS (SELECT *, CASE WHEN """ + _SHOP_MISSING_SQL + """ THEN 'missing_field' END AS reason
      FROM req)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN coalesce((SELECT max(id) FROM shop), 0)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY received_at, request_id)
       END AS shop_id,
       CASE WHEN reason IS NULL THEN """ + _region_case("province") + """ END AS region,
       CASE WHEN reason IS NULL THEN concat_ws(', ', address_detail, ward, district, province)
       END AS address,
       CASE WHEN reason IS NULL THEN CASE WHEN status IS NULL OR status = '' THEN 'active'
                                          ELSE status END END AS status
FROM c
"""

UPDATE_SHOPS_SQL = """
WITH req AS (""" + duckdb_kind_sql("shop_update") + """),
c AS (SELECT req.*, CASE WHEN """ + _SHOP_MISSING_SQL.replace("name", "req.name") + """
                         THEN 'missing_field'
                         WHEN s.id IS NULL THEN 'unknown_shop' END AS reason
      FROM req LEFT JOIN (SELECT DISTINCT id FROM shop) s ON s.id = req.id),
w AS (SELECT id, """ + _region_case("province") + """ AS region,
             concat_ws(', ', address_detail, ward, district, province) AS address,
             CASE WHEN status IS NULL OR status = '' THEN 'active' ELSE status END AS status
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
                                         request_id DESC) AS rn
            FROM c WHERE reason IS NULL) WHERE rn = 1)
SELECT c.request_id, c.id AS shop_id, c.reason IS NULL AS accepted, c.reason,
       CASE WHEN c.reason IS NULL THEN w.region END AS region,
       CASE WHEN c.reason IS NULL THEN w.address END AS address,
       CASE WHEN c.reason IS NULL THEN w.status END AS status
FROM c LEFT JOIN w ON w.id = c.id
"""

LOAD_USERS_SQL = """
WITH req AS (""" + duckdb_kind_sql("user_new") + """),
c AS (SELECT req.*, CASE WHEN name IS NULL OR name = '' OR phone IS NULL OR phone = ''
                              OR role IS NULL OR role = '' THEN 'missing_field'
                         WHEN role = 'staff' AND coalesce(shop_id, 0) = 0 THEN 'no_shop'
                         WHEN phone IN (SELECT phone FROM app_user WHERE phone IS NOT NULL)
                         THEN 'phone_in_use' END AS r0 FROM req),
d AS (SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (
                     PARTITION BY phone, r0 IS NULL ORDER BY received_at, request_id) > 1
                     THEN 'phone_in_use' ELSE r0 END AS reason FROM c)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN coalesce((SELECT max(id) FROM app_user), 0)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY received_at, request_id)
       END AS user_id,
       CASE WHEN reason IS NULL AND role = 'staff' THEN shop_id END AS shop_id
FROM d
"""

UPDATE_PRODUCTS_SQL = """
WITH req AS (""" + duckdb_kind_sql("product_update") + """),
c AS (SELECT req.*, CASE WHEN req.name IS NULL OR req.name = '' OR coalesce(req.price, 0) = 0
                         THEN 'missing_field'
                         WHEN p.id IS NULL THEN 'unknown_product' END AS reason
      FROM req LEFT JOIN (SELECT DISTINCT id FROM product) p ON p.id = req.id),
w AS (SELECT id, name, price, nullif(sale_price, 0) AS sale_price FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC,
                                     request_id DESC) AS rn
        FROM c WHERE reason IS NULL) WHERE rn = 1)
SELECT c.request_id, c.id AS product_id, c.reason IS NULL AS accepted, c.reason,
       CASE WHEN c.reason IS NULL THEN w.name END AS name,
       CASE WHEN c.reason IS NULL THEN w.price END AS price,
       CASE WHEN c.reason IS NULL THEN w.sale_price END AS sale_price
FROM c LEFT JOIN w ON w.id = c.id
"""

DELETE_PRODUCTS_SQL = """
WITH req AS (""" + duckdb_kind_sql("product_delete") + """),
c AS (SELECT req.request_id, req.id, p.id IS NOT NULL AS known,
             coalesce(s.net, 0) AS net,
             row_number() OVER (PARTITION BY req.id ORDER BY req.received_at, req.request_id) = 1
               AS first
      FROM req LEFT JOIN (SELECT DISTINCT id FROM product) p ON p.id = req.id
      LEFT JOIN (SELECT product_id, sum(quantity) AS net FROM stock_lot GROUP BY 1) s
        ON s.product_id = req.id)
SELECT request_id, id AS product_id, reason IS NULL AS accepted, reason FROM (
  SELECT *, CASE WHEN NOT known THEN 'unknown_product' WHEN net > 0 THEN 'has_stock'
                 WHEN NOT first THEN 'unknown_product' END AS reason FROM c)
"""

_CODE_CANDIDATES_SQL = """
cand AS (SELECT r.request_id, t.i AS try,
                (""" + str(CODE_LOW) + """ + t.i * """ + str(CODE_SPAN) + """
                 + ((r.request_id % """ + str(CODE_SPAN) + """) * """ + str(CODE_MULTIPLIER) + """ + """ + str(CODE_OFFSET) + """)
                   % """ + str(CODE_SPAN) + """)::VARCHAR AS code
         FROM ranked r, range(""" + str(CODE_TRIES) + """) t(i)),
free AS (SELECT request_id, arg_min(code, try) AS code FROM cand
         WHERE code NOT IN (SELECT code FROM product WHERE code IS NOT NULL)
         GROUP BY request_id)"""

ASSIGN_PRODUCT_CODES_SQL = """
WITH ranked AS (SELECT request_id FROM (""" + duckdb_kind_sql("product_new") + """)),
""" + _CODE_CANDIDATES_SQL + """
SELECT r.request_id, f.code, CASE WHEN f.code IS NULL THEN 'no_code' END AS reason
FROM ranked r LEFT JOIN free f ON f.request_id = r.request_id
"""

LOAD_PRODUCTS_SQL = """
WITH req AS (""" + duckdb_kind_sql("product_new") + """),
c AS (SELECT *, CASE WHEN name IS NULL OR name = '' OR coalesce(price, 0) = 0
                          OR image IS NULL OR image = '' THEN 'missing_field' END AS r0 FROM req),
ranked AS (SELECT request_id FROM c WHERE r0 IS NULL),
""" + _CODE_CANDIDATES_SQL + """,
d AS (SELECT c.*, coalesce(c.r0, CASE WHEN f.code IS NULL THEN 'no_code' END) AS reason
      FROM c LEFT JOIN free f ON f.request_id = c.request_id)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN coalesce((SELECT max(id) FROM product), 0)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY received_at, request_id)
       END AS product_id,
       CASE WHEN reason IS NULL THEN price END AS price,
       CASE WHEN reason IS NULL THEN nullif(sale_price, 0) END AS sale_price,
       CASE WHEN reason IS NULL THEN 'uploads/' || image END AS image_url
FROM d
"""
