"""Loading, validating, publishing and restoring the shop's tables.

Every load reads under the declared schema, removes exact repeats, sets aside rows
that break a rule in a quarantine table naming the rule, and writes the rest as a
typed table.  Counts are taken from the written tables, so a load report always
describes what was published.  Reference checks use the tables written in the
same run, which also cuts the lineage between steps.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions.text import email_key
from stockroom.operators.orders import current_orders
from stockroom.operators.writes import assign_consecutive_ids, insert_ignore, insert_select
from stockroom.plans.enrich import derive_vendor_contacts
from stockroom.schema import MASTER_TABLES, SCHEMAS, SEASONS, TABLE_NAMES
from stockroom.sources.buckets import BUCKET_WIDTH, BucketedTable
from stockroom.sources.storage import TableSet, read_text_record, write_table, write_text_record
from stockroom.sources.tables import Tables

#: Identifying key of each fixed master table.
MASTER_KEYS = {
    "category_tree": ("id",), "product_attr": ("kind", "code"), "storage_bin": ("id",),
    "maker": ("id",), "promo_code": ("id",),
}

LOAD_REPORT = "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint"
CATALOGUE_REPORT = (
    "table_name string, rows_read bigint, rows_repeated bigint, rows_quarantined bigint, rows_written bigint"
)


def _flag(df: DataFrame, ref: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's key is present in ``ref`` (NULL keys are not)."""
    present = ref.select(*keys).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])) \
        .distinct().withColumn(flag, F.lit(True))
    return df.join(present, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _first_rule(*rules: tuple[str, Column]) -> Column:
    """Name of the first broken rule (rule columns are True when broken), else NULL."""
    out = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        out = F.when(broken, F.lit(name)).otherwise(out)
    return out


def master_data_load(t: Tables, out: str) -> DataFrame:
    """Load the fixed master tables and write the rows with a present, unique key.

    Distinct rows whose key is NULL or shared with another distinct row are rejected;
    written rows keep every value unchanged.  Returns one row per table.
    """
    report = []
    for name in MASTER_TABLES:
        raw = t[name]
        key = list(MASTER_KEYS[name])
        distinct = raw.distinct()
        has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        per_key = distinct.where(has_key).groupBy(*key).agg(F.count("*").alias("_n"))
        flagged = distinct.join(per_key, key, "left")
        rejected = F.col("_n").isNull() | (F.col("_n") > 1)
        written = write_table(flagged.where(~rejected).select(*raw.columns), f"{out}/{name}")
        n_rejected = flagged.where(rejected).count()
        report.append((name, raw.count(), written.count(), n_rejected))
    return t.spark.createDataFrame(report, LOAD_REPORT)


def _write_checked(checked: DataFrame, raw: DataFrame, table: str, rule: Column, out: str,
                   sort_within: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the checked rows in one pass, and return the good ones and the quarantine.

    Rows that break a rule lie in a partition of their own, so reading the good ones never
    touches them.  The quarantine is stored once more as JSON with each row's first broken rule.
    """
    rows = checked.select(*raw.columns, rule.alias("broken_rule")).withColumn("rejected", F.col("broken_rule").isNotNull())
    order = ["rejected", *sort_within] if sort_within else None
    written = write_table(rows, f"{out}/{table}", partition_by=["rejected"], sort_within=order)
    bad = written.where("rejected").select(
        F.lit(table).alias("table_name"), F.col("broken_rule").alias("rule"), F.to_json(F.struct(*raw.columns)).alias("row"))
    return written.where("not rejected").select(*raw.columns), write_table(bad, f"{out}/quarantine/{table}")


def catalogue_load(t: Tables, out: str) -> DataFrame:
    """Load products, price history and stock; quarantine rows with broken references.

    A product is bad when a type, colour or size code is not in product_attr or its
    season is not a known label; a price row when its product is not a good product
    or its vendor is unknown; a stock row when its bin is unknown or its offer has no
    good price row.  Clean tables and the quarantine are written under ``out``.
    """
    attr = t["product_attr"]
    report = []

    product = t["product"].distinct()
    checked = product
    for kind, col in (("type", "producttypeid"), ("colour", "colorid"), ("size", "productsizeid")):
        codes = attr.where(F.col("kind") == kind).select(F.col("code").alias(col))
        checked = _flag(checked, codes, [col], f"_ok_{col}")
    rule = _first_rule(
        ("producttypeid", F.col("producttypeid").isNotNull() & ~F.col("_ok_producttypeid")),
        ("colorid", F.col("colorid").isNotNull() & ~F.col("_ok_colorid")),
        ("productsizeid", F.col("productsizeid").isNotNull() & ~F.col("_ok_productsizeid")),
        ("season", F.col("season").isNotNull() & ~F.col("season").isin(*SEASONS)),
    )
    good_product, bad_product = _write_checked(checked, product, "product", rule, out)

    prices = t["offer_price"].distinct()
    checked = _flag(prices, good_product.select(F.col("id").alias("productid")), ["productid"], "_ok_p")
    checked = _flag(checked, t["maker"].select(F.col("id").alias("vendorid")), ["vendorid"], "_ok_v")
    rule = _first_rule(("productid", ~F.col("_ok_p")), ("vendorid", ~F.col("_ok_v")))
    good_prices, bad_prices = _write_checked(checked, prices, "offer_price", rule, out)

    stock = t["bin_stock"].distinct()
    checked = _flag(stock, t["storage_bin"].select(F.col("id").alias("binid")), ["binid"], "_ok_b")
    checked = _flag(checked, good_prices.select("productid", "vendorid"), ["productid", "vendorid"], "_ok_o")
    rule = _first_rule(("binid", ~F.col("_ok_b")), ("offer", ~F.col("_ok_o")))
    good_stock, bad_stock = _write_checked(checked, stock, "bin_stock", rule, out)

    for name, good, bad in (("product", good_product, bad_product), ("offer_price", good_prices, bad_prices),
                            ("bin_stock", good_stock, bad_stock)):
        read, written, quarantined = t[name].count(), good.count(), bad.count()
        report.append((name, read, read - written - quarantined, quarantined, written))
    return t.spark.createDataFrame(report, CATALOGUE_REPORT)


def order_line_load(t: Tables, out: str) -> DataFrame:
    """Load order lines: drop exact repeats, quarantine invalid lines, write the rest.

    A line is invalid when its count is not positive, its discount is outside
    0..100, or its order is not in shop_order (first broken rule in that order).
    """
    lines = t["order_line"].distinct()
    orders = t["shop_order"].select(F.col("id").alias("salesorderid"))
    checked = _flag(lines, orders, ["salesorderid"], "_ok_order")
    rule = _first_rule(
        ("productcount", F.col("productcount") <= 0),
        ("discountpercent", ~F.col("discountpercent").between(0, 100)),
        ("salesorderid", ~F.col("_ok_order")),
    )
    return _write_checked(checked, lines, "order_line", rule, out, sort_within=["salesorderid", "orderline"])[0]


def upsert_order_changes(spark: SparkSession, changes: DataFrame, root: str,
                         bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Merge order changes into the current-orders table kept under ``root``; return the table.

    Only the buckets of order ids that the changes fall into are read and rewritten.  Merging
    rows again changes nothing, so changes may come in any batches and order, and after a
    stop the same call is repeated.
    """
    table = BucketedTable(spark, root, SCHEMAS["shop_order"], "id", bucket_width)
    table.merge(changes, current_orders)
    return table.read()


def customer_insert_ignore(t: Tables, target: DataFrame | None = None) -> DataFrame:
    """Customer rows inserted in order of (created_at, id) into a table unique on id and
    on the normalised email; a row clashing with one inserted before it is skipped."""
    keys = {"id": F.col("id"), "email": email_key(F.col("email"))}
    rows = t["customer_account"]
    inserted = insert_ignore(target, rows, keys, ["created_at", "id"])
    return inserted.select("id", "email", "created_at")


def customer_number_assign(t: Tables) -> DataFrame:
    """Consecutive numbers 1..n in order of registration (created_at, then id)."""
    return assign_consecutive_ids(t["customer_account"].select("id", "created_at"), ["created_at", "id"]) \
        .select("id", "seq")


def table_row_counts(t: Tables, names: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Rows of every table, repeats included (Parquet answers from file metadata)."""
    counts = [t[n].agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
              for n in names]
    return reduce(DataFrame.unionByName, counts)


def bin_id_bounds(t: Tables) -> DataFrame:
    """Lowest and highest bin id and bin count per site, plus a NULL-site row for all bins."""
    return t["storage_bin"].rollup("warehouseid").agg(
        F.min("id").alias("min_binid"), F.max("id").alias("max_binid"), F.count("*").alias("bins")
    )


def export_snapshot(t: Tables, folder: str, names: tuple[str, ...] = TABLE_NAMES) -> dict:
    """Write every table under ``folder`` and a manifest of schemas and row counts."""
    entries = {}
    for name in names:
        path = f"{folder}/{name}"
        t[name].write.mode("errorifexists").parquet(path)
        written = t.spark.read.schema(t[name].schema).parquet(path)
        entries[name] = {"path": path, "schema": t[name].schema.json(), "rows": written.count()}
    manifest = {"tables": entries}
    write_text_record(t.spark, f"{folder}/_manifest", manifest)
    return manifest


def restore_snapshot(spark: SparkSession, folder: str, live: TableSet) -> tuple[bool, dict]:
    """Replace the live tables by the snapshot, only if every table matches the manifest.

    Each table is scanned and its schema and row count compared with the manifest;
    on any mismatch nothing is published.  On success one new live version points at
    the snapshot's data.
    """
    manifest = read_text_record(spark, f"{folder}/_manifest")
    tables, counts, paths = {}, {}, {}
    for name, entry in manifest["tables"].items():
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        df = spark.read.parquet(entry["path"])
        if df.schema.simpleString() != schema.simpleString():
            return False, manifest
        n = df.count()
        if n != entry["rows"]:
            return False, manifest
        tables[name], counts[name], paths[name] = spark.read.schema(schema).parquet(entry["path"]), n, entry["path"]
    live.publish(tables, counts=counts, paths=paths)
    return True, manifest


def snapshot_export_restore(t: Tables, root: str) -> DataFrame:
    """Export every table with a manifest, restore them all from it, and report."""
    live = TableSet(t.spark, f"{root}/live")
    export_snapshot(t, f"{root}/snapshot")
    ok, manifest = restore_snapshot(t.spark, f"{root}/snapshot", live)
    rows = []
    for name in manifest["tables"]:
        n = live.table(name).count() if ok else manifest["tables"][name]["rows"]
        rows.append((name, n, ok))
    return t.spark.createDataFrame(rows, "table_name string, row_count bigint, restored boolean")


def table_roundtrip(t: Tables, folder: str, name: str = "product") -> DataFrame:
    """Write a table under its declared schema and scan it back by that schema."""
    schema = SCHEMAS[name]
    t[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write \
        .mode("errorifexists").parquet(f"{folder}/{name}")
    return t.spark.read.schema(schema).parquet(f"{folder}/{name}")


# Reference SQL (DuckDB dialect) for the standard runs, used by the test-suite.
_MASTER_ROW = """
SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read,
       (SELECT count(*) FROM d WHERE NOT rejected) AS rows_written,
       (SELECT count(*) FROM d WHERE rejected) AS rows_rejected
FROM (SELECT 1) x"""


def _master_sql(table: str, key: tuple[str, ...]) -> str:
    k = ", ".join(key)
    present = " AND ".join(f"{c} IS NOT NULL" for c in key)
    return (
        f"(WITH dd AS (SELECT DISTINCT * FROM {table}), "
        f"kc AS (SELECT {k}, count(*) AS n FROM dd WHERE {present} GROUP BY {k}), "
        f"d AS (SELECT dd.*, (kc.n IS NULL OR kc.n > 1) AS rejected FROM dd LEFT JOIN kc USING ({k}))"
        + _MASTER_ROW.format(t=table) + ")"
    )


MASTER_DATA_LOAD_SQL = " UNION ALL ".join(_master_sql(t, k) for t, k in MASTER_KEYS.items())

CATALOGUE_LOAD_SQL = """
WITH p AS (SELECT DISTINCT * FROM product),
pbad AS (SELECT * FROM p WHERE
  (producttypeid IS NOT NULL AND producttypeid NOT IN (SELECT code FROM product_attr WHERE kind = 'type'))
  OR (colorid IS NOT NULL AND colorid NOT IN (SELECT code FROM product_attr WHERE kind = 'colour'))
  OR (productsizeid IS NOT NULL AND productsizeid NOT IN (SELECT code FROM product_attr WHERE kind = 'size'))
  OR (season IS NOT NULL AND season NOT IN ('На любой сезон', 'Зима', 'Демисезон', 'Весна', 'Лето', 'Осень'))),
pgood AS (SELECT * FROM p EXCEPT SELECT * FROM pbad),
o AS (SELECT DISTINCT * FROM offer_price),
ogood AS (SELECT * FROM o WHERE productid IN (SELECT id FROM pgood) AND vendorid IN (SELECT id FROM maker)),
s AS (SELECT DISTINCT * FROM bin_stock),
sgood AS (SELECT * FROM s WHERE binid IN (SELECT id FROM storage_bin)
          AND (productid, vendorid) IN (SELECT (productid, vendorid) FROM ogood))
SELECT 'product' AS table_name, (SELECT count(*) FROM product) AS rows_read,
       (SELECT count(*) FROM product) - (SELECT count(*) FROM p) AS rows_repeated,
       (SELECT count(*) FROM pbad) AS rows_quarantined, (SELECT count(*) FROM pgood) AS rows_written
UNION ALL
SELECT 'offer_price', (SELECT count(*) FROM offer_price), (SELECT count(*) FROM offer_price) - (SELECT count(*) FROM o),
       (SELECT count(*) FROM o) - (SELECT count(*) FROM ogood), (SELECT count(*) FROM ogood)
UNION ALL
SELECT 'bin_stock', (SELECT count(*) FROM bin_stock), (SELECT count(*) FROM bin_stock) - (SELECT count(*) FROM s),
       (SELECT count(*) FROM s) - (SELECT count(*) FROM sgood), (SELECT count(*) FROM sgood)
"""

ORDER_LINE_LOAD_SQL = """
SELECT DISTINCT * FROM order_line
WHERE productcount > 0 AND discountpercent BETWEEN 0 AND 100
  AND salesorderid IN (SELECT id FROM shop_order)
"""

ORDER_CHANGES_UPSERT_SQL = """
SELECT id, ordernumber, orderdate, orderstatus, customerid, needdelivery, deliverydate, deliverytimeinterval,
       deliverycost, price, total, promocodeid, pickupwarehouseid, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC,
        coalesce(list_position(['Новый','Подтвержден','Оплачен','Доставлен','Отменен'], orderstatus), 0) DESC,
        ordernumber, orderdate, orderstatus, customerid, needdelivery NULLS FIRST, deliverydate NULLS FIRST,
        deliverytimeinterval NULLS FIRST, deliverycost NULLS FIRST, price NULLS FIRST, total NULLS FIRST,
        promocodeid NULLS FIRST, pickupwarehouseid NULLS FIRST) AS rn
      FROM shop_order) WHERE rn = 1
"""

CUSTOMER_INSERT_IGNORE_SQL = """
SELECT id, email, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(trim(email)) ORDER BY created_at, id) AS rn FROM customer_account)
WHERE rn = 1
"""

CUSTOMER_NUMBER_ASSIGN_SQL = """
SELECT id, row_number() OVER (ORDER BY created_at, id) AS seq FROM customer_account
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in TABLE_NAMES
)

BIN_ID_BOUNDS_SQL = """
SELECT warehouseid, min(id) AS min_binid, max(id) AS max_binid, count(*) AS bins FROM storage_bin GROUP BY warehouseid
UNION ALL
SELECT NULL, min(id), max(id), count(*) FROM storage_bin
"""

SNAPSHOT_EXPORT_RESTORE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, true AS restored FROM {n}" for n in TABLE_NAMES
)

TABLE_ROUNDTRIP_SQL = """
SELECT id, productcode, name, description, producttypeid, season, productsizeid, colorid, specifications, category_ids
FROM product
"""


def vendor_names(files: DataFrame) -> DataFrame:
    """Distinct vendor names of the ``Vendor.csv`` seed files, with the ``file`` and ``line`` that brought each first.

    ``files`` has ``id``, ``name`` and ``content``.  The first field of every line after the header
    is a name and keeps its case and edge spaces; empty lines and names are skipped.
    """
    lines = files.where("name = 'Vendor.csv'").select(
        F.col("id").alias("file"), F.posexplode(F.split("content", "\n")).alias("line", "text")).where("line > 0")
    text = F.regexp_replace("text", r"\r\z", "")
    quoted = F.replace(F.regexp_extract(text, r'^"((?:[^"]++|"")*+)"', 1), F.lit('""'), F.lit('"'))
    name = F.when(text.startswith('"'), quoted).otherwise(F.regexp_extract(text, "^[^,]*", 0))
    return (
        lines.select(name.alias("name"), "file", "line").where("name <> ''")
        .groupBy("name").agg(F.min(F.struct("file", "line")).alias("first")).select("name", "first.*")
    )


def vendor_seed_load(files: DataFrame) -> DataFrame:
    """The vendor table that the seed files fill: ids 1, 2, ... by first appearance, contacts derived from the name."""
    numbered = assign_consecutive_ids(vendor_names(files), ["file", "line"], id_col="id")
    return insert_select(SCHEMAS["maker"], derive_vendor_contacts(numbered))


VENDOR_SEED_LOAD_SQL = """
WITH f AS (SELECT id, string_split(content, chr(10)) AS lines FROM seed_file WHERE name = 'Vendor.csv'),
     l AS (SELECT id AS file, unnest(range(1, len(lines) + 1)) AS line, rtrim(unnest(lines), chr(13)) AS text FROM f),
     n AS (SELECT file, line,
                  CASE WHEN text LIKE '"%' THEN replace(regexp_extract(text, '^"((?:[^"]|"")*)"', 1), '""', '"')
                       ELSE split_part(text, ',', 1) END AS name
           FROM l WHERE line > 1),
     d AS (SELECT name, min((file, line)) AS first FROM n WHERE name <> '' GROUP BY name)
SELECT row_number() OVER (ORDER BY first) AS id, name, '' AS description, 'address of ' || name AS address,
       replace(name, ' ', '_') || '@mail.ru' AS email, '+79998887766' AS phone
FROM d
"""
