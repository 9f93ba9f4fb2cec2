"""Data-quality rules over all tables.

Parquet tables enforce no constraints, so each constraint the shop's schema
declares is a job that returns its violations: duplicate keys, dangling references,
out-of-range values, missing or over-long values and unknown labels.  Every check is
an aggregate or an anti join keyed by the checked columns, so its cost grows with
the table and a hot key is reduced by partial aggregation before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import key_text
from stockroom.schema import DELIVERY_SLOTS, ORDER_STATUSES, SEASONS, SHIPMENT_STATUSES
from stockroom.sources.tables import Tables

#: Primary and unique keys: (table, key columns).
UNIQUE_KEYS = (
    ("category_tree", ("id",)), ("product_attr", ("kind", "code")), ("storage_bin", ("id",)),
    ("maker", ("id",)), ("maker", ("name",)), ("promo_code", ("id",)), ("promo_code", ("promocode",)),
    ("product", ("id",)), ("product", ("productcode",)), ("offer_price", ("vendorid", "productid", "fromdate")),
    ("bin_stock", ("productid", "vendorid", "binid")), ("customer_account", ("id",)),
    ("customer_account", ("email",)), ("order_line", ("salesorderid", "orderline")),
    ("shipment_line", ("shiphdrid", "shipline")),
)

#: Enumerated columns and their labels.
ENUMS = (
    ("product", "season", SEASONS), ("shop_order", "orderstatus", ORDER_STATUSES),
    ("shop_order", "deliverytimeinterval", DELIVERY_SLOTS), ("shipment_line", "status", SHIPMENT_STATUSES),
)

#: Allowed value ranges (inclusive bounds; None is open).  NULL values pass.
RANGES = (
    ("promo_code", "discountpercent", 0, 100, ("id",)),
    ("customer_account", "discountpercent", 0, 25, ("id",)),
    ("order_line", "productcount", 1, None, ("salesorderid", "orderline")),
    ("order_line", "discountpercent", 0, 100, ("salesorderid", "orderline")),
)

#: Declared column constraints: table -> [(column, not_null, max_length, decimal precision)].
#: A max_length given as a mapping depends on the row's attribute kind.
COLUMN_RULES = {
    "category_tree": [("id", True, None, None), ("name", False, 50, None), ("fullname", False, 500, None)],
    "product_attr": [("kind", True, None, None), ("code", True, None, None),
                     ("name", True, {"type": 20, "colour": 20, "size": 50}, None), ("age", False, 20, None)],
    "storage_bin": [("id", True, None, None), ("bin", True, 16, None), ("warehouseid", True, None, None),
                    ("warehousename", True, 500, None), ("isstore", True, None, None),
                    ("address", True, 1000, None), ("phone", True, 50, None), ("cityid", True, None, None),
                    ("cityname", True, 50, None)],
    "maker": [("id", True, None, None), ("name", True, 500, None), ("description", False, 1000, None),
              ("address", True, 1000, None), ("email", True, 50, None), ("phone", True, 50, None)],
    "promo_code": [("id", True, None, None), ("promocode", True, 8, None)],
    "product": [("id", True, None, None), ("productcode", True, 9, None), ("name", True, 500, None),
                ("description", False, 1000, None)],
    "offer_price": [("vendorid", True, None, None), ("productid", True, None, None),
                    ("unitcost", True, None, 15), ("fromdate", True, None, None)],
    "bin_stock": [("productid", True, None, None), ("vendorid", True, None, None), ("binid", True, None, None),
                  ("productcount", True, None, None)],
    "customer_account": [("id", True, None, None), ("fullname", True, 500, None), ("address", False, 1000, None),
                         ("email", True, 50, None), ("phone", True, 50, None)],
    "shop_order": [("id", True, None, None), ("ordernumber", True, 16, None), ("orderdate", True, None, None),
                   ("customerid", True, None, None), ("deliverycost", False, None, 13),
                   ("price", False, None, 15), ("total", False, None, 15)],
    "order_line": [("salesorderid", True, None, None), ("orderline", True, None, None),
                   ("productid", True, None, None), ("vendorid", True, None, None), ("unitcost", False, None, 13),
                   ("productcount", True, None, None), ("discountpercent", True, None, None)],
    "shipment_line": [("shiphdrid", True, None, None), ("shipnumber", True, 16, None),
                      ("shipdate", True, None, None), ("fromwarehouseid", True, None, None),
                      ("shipline", True, None, None), ("frombinid", True, None, None),
                      ("productid", True, None, None), ("vendorid", True, None, None)],
}

#: Row key used to point at a violating row in check_columns.
ROW_KEY = {
    "product_attr": ("kind", "code"), "offer_price": ("vendorid", "productid", "fromdate"),
    "bin_stock": ("productid", "vendorid", "binid"), "order_line": ("salesorderid", "orderline"),
    "shipment_line": ("shiphdrid", "shipline"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _all_present(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def check_unique(t: Tables) -> DataFrame:
    """Key values carried by two or more rows: table_name, rule, key, n."""
    found = []
    for table, cols in UNIQUE_KEYS:
        dup = (
            t[table].where(_all_present(cols)).groupBy(*cols).agg(F.count("*").alias("n"))
            .where(F.col("n") > 1)
        )
        found.append(dup.select(
            F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("rule"), key_text(*cols).alias("key"), "n"
        ))
    return _union(found)


def _dangling(child: DataFrame, table: str, cols: list[str], parent: DataFrame, pcols: list[str],
              rule: str) -> DataFrame:
    # References and their targets meet in one aggregate, which holds each key once and sorts nothing.
    refs = child.select(*cols, F.lit(False).alias("_exists"))
    targets = parent.select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)], F.lit(True).alias("_exists"))
    keys = refs.unionByName(targets).where(_all_present(cols)).groupBy(*cols).agg(F.max("_exists").alias("_exists"))
    missing = keys.where(~F.col("_exists"))
    return missing.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key_text(*cols).alias("key"))


def check_foreign_keys(t: Tables) -> DataFrame:
    """References that point to no existing row: table_name, rule, key (the child values)."""
    attr = t["product_attr"]
    found = []
    for kind, col in (("type", "producttypeid"), ("colour", "colorid"), ("size", "productsizeid")):
        codes = attr.where(F.col("kind") == kind)
        found.append(_dangling(t["product"], "product", [col], codes, ["code"], f"{col} -> product_attr.code[{kind}]"))
    links = t["product"].select(F.explode("category_ids").alias("category_ids"))
    found.append(_dangling(links, "product", ["category_ids"], t["category_tree"], ["id"],
                           "category_ids -> category_tree.id"))
    tree = t["category_tree"].where(F.col("parentid") != 0)
    found.append(_dangling(tree, "category_tree", ["parentid"], t["category_tree"], ["id"],
                           "parentid -> category_tree.id"))
    found.append(_dangling(t["offer_price"], "offer_price", ["productid"], t["product"], ["id"],
                           "productid -> product.id"))
    found.append(_dangling(t["offer_price"], "offer_price", ["vendorid"], t["maker"], ["id"],
                           "vendorid -> maker.id"))
    found.append(_dangling(t["bin_stock"], "bin_stock", ["productid", "vendorid"], t["offer_price"],
                           ["productid", "vendorid"], "productid,vendorid -> offer_price.productid,vendorid"))
    found.append(_dangling(t["bin_stock"], "bin_stock", ["binid"], t["storage_bin"], ["id"],
                           "binid -> storage_bin.id"))
    found.append(_dangling(t["shop_order"], "shop_order", ["customerid"], t["customer_account"], ["id"],
                           "customerid -> customer_account.id"))
    found.append(_dangling(t["shop_order"], "shop_order", ["promocodeid"], t["promo_code"], ["id"],
                           "promocodeid -> promo_code.id"))
    found.append(_dangling(t["shop_order"], "shop_order", ["pickupwarehouseid"], t["storage_bin"], ["warehouseid"],
                           "pickupwarehouseid -> storage_bin.warehouseid"))
    found.append(_dangling(t["order_line"], "order_line", ["salesorderid"], t["shop_order"], ["id"],
                           "salesorderid -> shop_order.id"))
    found.append(_dangling(t["order_line"], "order_line", ["productid", "vendorid"], t["offer_price"],
                           ["productid", "vendorid"], "productid,vendorid -> offer_price.productid,vendorid"))
    found.append(_dangling(t["shipment_line"], "shipment_line", ["frombinid"], t["storage_bin"], ["id"],
                           "frombinid -> storage_bin.id"))
    found.append(_dangling(t["shipment_line"], "shipment_line", ["tobinid"], t["storage_bin"], ["id"],
                           "tobinid -> storage_bin.id"))
    found.append(_dangling(t["shipment_line"], "shipment_line", ["salesorderid", "orderline"], t["order_line"],
                           ["salesorderid", "orderline"], "salesorderid,orderline -> order_line.salesorderid,orderline"))
    return _union(found)


def check_ranges(t: Tables) -> DataFrame:
    """Discounts and ordered quantities outside their ranges: table_name, rule, key, value."""
    found = []
    for table, col, lo, hi, key in RANGES:
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (F.col(col) < lo)
        if hi is not None:
            bad = bad | (F.col(col) > hi)
        found.append(
            t[table].where(F.col(col).isNotNull() & bad).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("rule"), key_text(*key).alias("key"),
                F.col(col).cast("bigint").alias("value"),
            ).distinct()
        )
    return _union(found)


def check_columns(t: Tables, rules_by_table: dict | None = None) -> DataFrame:
    """NOT NULL, text length and decimal precision violations of every declared column.

    One scan per table builds an array of the rules each row breaks, which is then
    exploded: table_name, rule ('not_null', 'max_length', 'precision'), column, key, value.
    """
    found = []
    for table, rules in (rules_by_table or COLUMN_RULES).items():
        df = t.as_stored(table)
        key = ROW_KEY.get(table, ("id",))
        broken = []
        for col, not_null, max_len, precision in rules:
            if not_null:
                broken.append(F.when(F.col(col).isNull(), F.struct(
                    F.lit("not_null").alias("rule"), F.lit(col).alias("column"), F.lit(None).cast("string").alias("value"))))
            if isinstance(max_len, dict):
                limit = F.lit(None).cast("int")
                for kind, n in max_len.items():
                    limit = F.when(F.col("kind") == kind, F.lit(n)).otherwise(limit)
                max_len = limit
            if max_len is not None:
                broken.append(F.when(F.length(col) > max_len, F.struct(
                    F.lit("max_length").alias("rule"), F.lit(col).alias("column"), F.col(col).cast("string").alias("value"))))
            if precision is not None:
                fits = F.col(col).try_cast(f"decimal({precision},2)").isNotNull()
                broken.append(F.when(F.col(col).isNotNull() & ~fits, F.struct(
                    F.lit("precision").alias("rule"), F.lit(col).alias("column"), F.col(col).cast("string").alias("value"))))
        violations = F.filter(F.array(*broken), lambda v: v.isNotNull())
        exploded = df.select(key_text(*key).alias("key"), F.explode(violations).alias("v"))
        found.append(exploded.select(
            F.lit(table).alias("table_name"), F.col("v.rule").alias("rule"), F.col("v.column").alias("column"),
            "key", F.col("v.value").alias("value"),
        ))
    return _union(found)


def check_enums(t: Tables) -> DataFrame:
    """Labels outside their lists: table_name, rule, value, rows (repeats included)."""
    found = []
    for table, col, labels in ENUMS:
        found.append(
            t[table].where(F.col(col).isNotNull() & ~F.col(col).isin(*labels))
            .groupBy(F.col(col).alias("value")).agg(F.count("*").alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("rule"), "value", "rows")
        )
    return _union(found)


def check_type_categories(t: Tables) -> DataFrame:
    """Product-category links not allowed for the product's type: productid, categoryid."""
    links = t["product"].where(F.col("producttypeid").isNotNull()).select(
        F.col("id").alias("productid"), "producttypeid", F.explode("category_ids").alias("categoryid")
    ).where(F.col("categoryid").isNotNull())
    allowed = t["product_attr"].where(F.col("kind") == "type").select(
        F.col("code").alias("producttypeid"), F.explode("category_ids").alias("categoryid")
    ).distinct()
    return links.join(allowed, ["producttypeid", "categoryid"], "left_anti").select("productid", "categoryid").distinct()


AUDIT_SHAPE = ("check_name", "table_name", "rule", "key", "detail")


def all_violations(t: Tables) -> DataFrame:
    """Every violation of every rule in one shape: check_name, table_name, rule, key, detail."""
    def shape(df: DataFrame, name: str, key: Column, detail: Column,
              table: Column | None = None, rule: Column | None = None) -> DataFrame:
        return df.select(
            F.lit(name).alias("check_name"),
            (table if table is not None else F.col("table_name")).alias("table_name"),
            (rule if rule is not None else F.col("rule")).alias("rule"),
            key.cast("string").alias("key"), detail.cast("string").alias("detail"),
        )

    return _union([
        shape(check_unique(t), "unique", F.col("key"), F.col("n")),
        shape(check_foreign_keys(t), "foreign_key", F.col("key"), F.lit(None)),
        shape(check_ranges(t), "range", F.col("key"), F.col("value")),
        shape(check_columns(t), "column", F.col("key"), F.concat_ws("=", "column", "value")),
        shape(check_enums(t), "enum", F.col("value"), F.col("rows")),
        shape(check_type_categories(t), "type_category", key_text("productid", "categoryid"), F.lit(None),
              table=F.lit("product"), rule=F.lit("category_ids -> product_attr.category_ids[type]")),
    ])


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS rule, "
    f"concat_ws('|', {', '.join(f'coalesce(CAST({c} AS VARCHAR), {chr(39)}{chr(39)})' for c in cols)}) AS key, "
    f"count(*) AS n FROM {table} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
    f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for table, cols in UNIQUE_KEYS
)

CHECK_RANGES_SQL = """
SELECT DISTINCT 'promo_code' AS table_name, 'discountpercent' AS rule, CAST(id AS VARCHAR) AS key,
       CAST(discountpercent AS BIGINT) AS value FROM promo_code WHERE discountpercent < 0 OR discountpercent > 100
UNION ALL
SELECT DISTINCT 'customer_account', 'discountpercent', CAST(id AS VARCHAR), CAST(discountpercent AS BIGINT)
FROM customer_account WHERE discountpercent < 0 OR discountpercent > 25
UNION ALL
SELECT DISTINCT 'order_line', 'productcount', CAST(salesorderid AS VARCHAR) || '|' || CAST(orderline AS VARCHAR),
       CAST(productcount AS BIGINT) FROM order_line WHERE productcount <= 0
UNION ALL
SELECT DISTINCT 'order_line', 'discountpercent', CAST(salesorderid AS VARCHAR) || '|' || CAST(orderline AS VARCHAR),
       CAST(discountpercent AS BIGINT) FROM order_line WHERE discountpercent < 0 OR discountpercent > 100
"""

CHECK_ENUMS_SQL = """
SELECT 'product' AS table_name, 'season' AS rule, season AS value, count(*) AS rows FROM product
WHERE season IS NOT NULL AND season NOT IN ('На любой сезон', 'Зима', 'Демисезон', 'Весна', 'Лето', 'Осень')
GROUP BY season
UNION ALL
SELECT 'shop_order', 'orderstatus', orderstatus, count(*) FROM shop_order
WHERE orderstatus IS NOT NULL AND orderstatus NOT IN ('Новый', 'Подтвержден', 'Оплачен', 'Доставлен', 'Отменен')
GROUP BY orderstatus
UNION ALL
SELECT 'shop_order', 'deliverytimeinterval', deliverytimeinterval, count(*) FROM shop_order
WHERE deliverytimeinterval IS NOT NULL AND deliverytimeinterval NOT IN ('10:00-14:00', '14:00-18:00', '18:00-22:00')
GROUP BY deliverytimeinterval
UNION ALL
SELECT 'shipment_line', 'status', status, count(*) FROM shipment_line
WHERE status IS NOT NULL AND status NOT IN ('В сборке', 'У курьера', 'Доставлен')
GROUP BY status
"""

CHECK_TYPE_CATEGORIES_SQL = """
WITH links AS (SELECT p.id AS productid, p.producttypeid, u.cid AS categoryid
               FROM product p, unnest(p.category_ids) AS u(cid)
               WHERE p.producttypeid IS NOT NULL AND u.cid IS NOT NULL),
allowed AS (SELECT DISTINCT a.code AS producttypeid, u.cid AS categoryid
            FROM product_attr a, unnest(a.category_ids) AS u(cid) WHERE a.kind = 'type')
SELECT DISTINCT l.productid, l.categoryid FROM links l
WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a.producttypeid = l.producttypeid AND a.categoryid = l.categoryid)
"""


def _fk_sql(child: str, cols: list[str], parent: str, pcols: list[str], rule: str,
            child_filter: str = "TRUE", parent_filter: str = "TRUE", table_name: str | None = None) -> str:
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    key = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    match = " AND ".join(f"p.{pc} = c.{cc}" for pc, cc in zip(pcols, cols))
    return (
        f"SELECT DISTINCT '{table_name or child}' AS table_name, '{rule}' AS rule, {key} AS key "
        f"FROM (SELECT {', '.join(cols)} FROM {child} WHERE {child_filter}) c WHERE {present} "
        f"AND NOT EXISTS (SELECT 1 FROM (SELECT * FROM {parent} WHERE {parent_filter}) p WHERE {match})"
    )


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join([
    _fk_sql("product", ["producttypeid"], "product_attr", ["code"], "producttypeid -> product_attr.code[type]",
            parent_filter="kind = 'type'"),
    _fk_sql("product", ["colorid"], "product_attr", ["code"], "colorid -> product_attr.code[colour]",
            parent_filter="kind = 'colour'"),
    _fk_sql("product", ["productsizeid"], "product_attr", ["code"], "productsizeid -> product_attr.code[size]",
            parent_filter="kind = 'size'"),
    _fk_sql("(SELECT unnest(category_ids) AS category_ids FROM product)", ["category_ids"], "category_tree", ["id"],
            "category_ids -> category_tree.id", table_name="product"),
    _fk_sql("category_tree", ["parentid"], "category_tree", ["id"], "parentid -> category_tree.id",
            child_filter="parentid <> 0"),
    _fk_sql("offer_price", ["productid"], "product", ["id"], "productid -> product.id"),
    _fk_sql("offer_price", ["vendorid"], "maker", ["id"], "vendorid -> maker.id"),
    _fk_sql("bin_stock", ["productid", "vendorid"], "offer_price", ["productid", "vendorid"],
            "productid,vendorid -> offer_price.productid,vendorid"),
    _fk_sql("bin_stock", ["binid"], "storage_bin", ["id"], "binid -> storage_bin.id"),
    _fk_sql("shop_order", ["customerid"], "customer_account", ["id"], "customerid -> customer_account.id"),
    _fk_sql("shop_order", ["promocodeid"], "promo_code", ["id"], "promocodeid -> promo_code.id"),
    _fk_sql("shop_order", ["pickupwarehouseid"], "storage_bin", ["warehouseid"],
            "pickupwarehouseid -> storage_bin.warehouseid"),
    _fk_sql("order_line", ["salesorderid"], "shop_order", ["id"], "salesorderid -> shop_order.id"),
    _fk_sql("order_line", ["productid", "vendorid"], "offer_price", ["productid", "vendorid"],
            "productid,vendorid -> offer_price.productid,vendorid"),
    _fk_sql("shipment_line", ["frombinid"], "storage_bin", ["id"], "frombinid -> storage_bin.id"),
    _fk_sql("shipment_line", ["tobinid"], "storage_bin", ["id"], "tobinid -> storage_bin.id"),
    _fk_sql("shipment_line", ["salesorderid", "orderline"], "order_line", ["salesorderid", "orderline"],
            "salesorderid,orderline -> order_line.salesorderid,orderline"),
])
