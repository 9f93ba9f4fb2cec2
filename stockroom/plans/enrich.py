"""Enriching master data: specifications, descriptions, names, codes and links.

Where a per-row procedure would touch one product at a time, these plans rewrite a
whole table in one pass.  Rule tables and attribute code lists are small and of
fixed size; they are joined by key (Spark broadcasts them by their measured size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import json as js
from stockroom.functions.codes import display_name, product_code
from stockroom.functions.text import split_full_name
from stockroom.operators import hierarchy
from stockroom.sources.tables import Tables

# Standard specification rules: product type names (trimmed) -> (material, package height).
# Every other type, an unknown type or no type gets DEFAULT_MATERIAL with height 2.
SPEC_RULES = [
    ("Сапоги", "кожа", 15), ("Туфли", "кожа", 15), ("Сандалии", "кожа", 15),
    ("Ботинки", "кожа", 15), ("Балетки", "кожа", 15),
    ("Валенки", "шерсть", 15), ("Шапка", "шерсть", 15),
    ("Кеды", "текстиль", 15),
    ("Резиновые сапоги", "ПВХ 100%", 15),
    ("Брюки", "хлопок 95%, эластан 5%", 2), ("Трусы", "хлопок 95%, эластан 5%", 2),
    ("Боди", "хлопок 100%", 2), ("Ползунки", "хлопок 100%", 2), ("Пижама", "хлопок 100%", 2),
    ("Футболка", "хлопок 100%", 2), ("Майка", "хлопок 100%", 2),
    ("Джемпер", "хлопок 82%, нейлон 18%", 2),
    ("Комбинезон", "полиэстер с утеплителем", 2), ("Куртка", "полиэстер с утеплителем", 2),
    ("Полукомбинезон", "полиэстер с утеплителем", 2),
    ("Свитер", "вискоза 50%, нейлон 50%", 2),
]
DEFAULT_MATERIAL = ("хлопок 69%, полиэстер 29%, эластан 2%", 2)
# Fixed specification values every product gets.
SPEC_STYLE = "классический"
SPEC_WEIGHT, SPEC_LENGTH, SPEC_WIDTH = 300, 26, 20
DESCRIPTION_JOIN = " цвета, изготовлены из "


def spec_rules(spark: SparkSession, rules=None) -> DataFrame:
    """The rules as a DataFrame: type_name, material, packageheight."""
    return spark.createDataFrame(rules or SPEC_RULES, "type_name string, material string, packageheight int")


def attribute_names(product_attr: DataFrame, kind: str, code_col: str, name_col: str) -> DataFrame:
    """Code -> name of one attribute kind (copies with one code collapse to one row)."""
    return (
        product_attr.where(F.col("kind") == kind)
        .select(F.col("code").alias(code_col), F.col("name").alias(name_col))
        .dropDuplicates([code_col])
    )


def enriched_products(t: Tables, rules: DataFrame | None = None) -> DataFrame:
    """Products with new specification fields and the standard description."""
    rules = rules if rules is not None else spec_rules(t.spark)
    types = attribute_names(t["product_attr"], "type", "producttypeid", "type_name")
    p = t["product"].join(types, "producttypeid", "left").withColumn("type_name", F.trim("type_name"))
    p = p.join(rules, "type_name", "left")
    material = F.coalesce(F.col("material"), F.lit(DEFAULT_MATERIAL[0]))
    height = F.coalesce(F.col("packageheight"), F.lit(DEFAULT_MATERIAL[1]))
    return p.select(
        "id", "productcode", "name", "producttypeid", "season", "productsizeid", "colorid", "category_ids",
        F.lit(SPEC_STYLE).alias("style"), material.alias("material"),
        F.lit(SPEC_WEIGHT).alias("productweight"), height.cast("int").alias("packageheight"),
        F.lit(SPEC_LENGTH).alias("packagelength"), F.lit(SPEC_WIDTH).alias("packagewifth"),
        F.concat(F.col("name"), F.lit(DESCRIPTION_JOIN), material).alias("description"),
    )


def specification_json() -> F.Column:
    """The specification fields as JSON text, NULL fields written out."""
    fields = F.struct("style", "material", "productweight", "packageheight", "packagelength", "packagewifth")
    return F.to_json(fields, {"ignoreNullFields": "false"})


def rewrite_products(enriched: DataFrame) -> DataFrame:
    """The product table with new specifications JSON and description, schema unchanged."""
    return enriched.select(
        "id", "productcode", "name", "description", "producttypeid", "season", "productsizeid",
        "colorid", specification_json().alias("specifications"), "category_ids",
    )


def product_name_build(t: Tables) -> DataFrame:
    """Display name '<type> <colour>' and product code of every product."""
    types = attribute_names(t["product_attr"], "type", "producttypeid", "type_name")
    colours = attribute_names(t["product_attr"], "colour", "colorid", "colour_name")
    p = t["product"].select("id", "producttypeid", "colorid")
    p = p.join(types, "producttypeid", "left").join(colours, "colorid", "left")
    return p.select(
        "id", display_name(F.col("type_name"), F.col("colour_name")).alias("built_name"),
        product_code(F.col("id")).alias("built_code"),
    )


def type_category_links(product: DataFrame, product_attr: DataFrame) -> DataFrame:
    """Every (productid, categoryid) allowed by the product's type, each pair once."""
    allowed = (
        product_attr.where(F.col("kind") == "type")
        .select(F.col("code").alias("producttypeid"), F.explode("category_ids").alias("categoryid"))
        .where(F.col("categoryid").isNotNull()).distinct()
    )
    return product.select(F.col("id").alias("productid"), "producttypeid") \
        .join(allowed, "producttypeid").select("productid", "categoryid").distinct()


def category_paths(t: Tables) -> DataFrame:
    return hierarchy.category_paths(t.spark, t["category_tree"])


def product_search_text(t: Tables) -> DataFrame:
    """Name, description and the style and material strings of the specifications."""
    spec = js.parse_object(F.col("specifications"))
    parts = [F.col("name"), F.col("description"), js.string_field(spec, "style"), js.string_field(spec, "material")]
    return t["product"].select("id", F.concat_ws(" ", *parts).alias("search_text"))


def customer_name_split(t: Tables) -> DataFrame:
    """First and last name fields split at the first space of the full name."""
    first, last = split_full_name(F.col("fullname"))
    return t["customer_account"].select("id", "fullname", first.alias("firstname"), last.alias("lastname"))


PRODUCT_NAME_BUILD_SQL = """
WITH ty AS (SELECT code, any_value(name) AS name FROM product_attr WHERE kind = 'type' GROUP BY code),
co AS (SELECT code, any_value(name) AS name FROM product_attr WHERE kind = 'colour' GROUP BY code)
SELECT p.id, coalesce(ty.name, '') || ' ' || coalesce(co.name, '') AS built_name,
       CASE WHEN p.id < 1000000 THEN substr('A' || CAST(p.id AS VARCHAR) || 'BCDEFG', 1, 7)
            ELSE 'B' || lpad(upper(to_base(p.id, 36)), 8, '0') END AS built_code
FROM product p LEFT JOIN ty ON ty.code = p.producttypeid LEFT JOIN co ON co.code = p.colorid
"""

ASSIGN_CATEGORIES_SQL = """
SELECT DISTINCT p.id AS productid, u.cid AS categoryid
FROM product p JOIN product_attr a ON a.kind = 'type' AND a.code = p.producttypeid,
     unnest(a.category_ids) AS u(cid)
WHERE u.cid IS NOT NULL
"""

CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(id, fullname, depth, seen) AS (
  SELECT id, name, 1, [id] FROM category_tree WHERE parentid IS NULL OR parentid = 0
  UNION ALL
  SELECT c.id, w.fullname || ' > ' || c.name, w.depth + 1, list_append(w.seen, c.id)
  FROM walk w JOIN category_tree c ON c.parentid = w.id
  WHERE NOT list_contains(w.seen, c.id))
SELECT id, fullname, CAST(depth AS INTEGER) AS depth FROM walk
"""

CUSTOMER_NAME_SPLIT_SQL = """
SELECT id, fullname,
       CASE WHEN strpos(fullname, ' ') > 0 THEN substr(fullname, 1, strpos(fullname, ' ') - 1) ELSE '' END AS firstname,
       CASE WHEN strpos(fullname, ' ') > 0 THEN substr(fullname, strpos(fullname, ' ') + 1) ELSE fullname END AS lastname
FROM customer_account
"""

PRODUCT_ENRICH_SQL = """
WITH rules(type_name, material, packageheight) AS (VALUES
  ('Сапоги', 'кожа', 15), ('Туфли', 'кожа', 15), ('Сандалии', 'кожа', 15), ('Ботинки', 'кожа', 15),
  ('Балетки', 'кожа', 15), ('Валенки', 'шерсть', 15), ('Шапка', 'шерсть', 15), ('Кеды', 'текстиль', 15),
  ('Резиновые сапоги', 'ПВХ 100%', 15), ('Брюки', 'хлопок 95%, эластан 5%', 2),
  ('Трусы', 'хлопок 95%, эластан 5%', 2), ('Боди', 'хлопок 100%', 2), ('Ползунки', 'хлопок 100%', 2),
  ('Пижама', 'хлопок 100%', 2), ('Футболка', 'хлопок 100%', 2), ('Майка', 'хлопок 100%', 2),
  ('Джемпер', 'хлопок 82%, нейлон 18%', 2), ('Комбинезон', 'полиэстер с утеплителем', 2),
  ('Куртка', 'полиэстер с утеплителем', 2), ('Полукомбинезон', 'полиэстер с утеплителем', 2),
  ('Свитер', 'вискоза 50%, нейлон 50%', 2)),
ty AS (SELECT code, any_value(name) AS name FROM product_attr WHERE kind = 'type' GROUP BY code),
m AS (SELECT p.id, p.name, coalesce(r.material, 'хлопок 69%, полиэстер 29%, эластан 2%') AS material,
             coalesce(r.packageheight, 2) AS packageheight
      FROM product p LEFT JOIN ty ON ty.code = p.producttypeid LEFT JOIN rules r ON r.type_name = trim(ty.name))
SELECT id, 'классический' AS style, material, 300 AS productweight, CAST(packageheight AS INTEGER) AS packageheight,
       26 AS packagelength, 20 AS packagewifth, name || ' цвета, изготовлены из ' || material AS description
FROM m
"""


# Contact fields the shop's loader derives from a name when a seed file has only names.
CONTACT_ADDRESS_PREFIX = "address of "
CONTACT_EMAIL_DOMAIN = "@mail.ru"
CUSTOMER_PHONE_PREFIX = "+7495"
CUSTOMER_PHONE_SUFFIX = "123456"
CUSTOMER_PHONE_LENGTH = 12
VENDOR_PHONE = "+79998887766"


def _email_from(name: F.Column) -> F.Column:
    return F.concat(F.replace(name, F.lit(" "), F.lit("_")), F.lit(CONTACT_EMAIL_DOMAIN))


def derive_customer_contacts(names: DataFrame) -> DataFrame:
    """From (id, fullname): name parts, 'address of <name>', '<name_with_underscores>@mail.ru'
    and the first 12 characters of '+7495<id>123456' as phone."""
    first, last = split_full_name(F.col("fullname"))
    phone = F.substring(F.concat(F.lit(CUSTOMER_PHONE_PREFIX), F.col("id").cast("string"),
                                 F.lit(CUSTOMER_PHONE_SUFFIX)), 1, CUSTOMER_PHONE_LENGTH)
    return names.select(
        "id", "fullname", first.alias("firstname"), last.alias("lastname"),
        F.concat(F.lit(CONTACT_ADDRESS_PREFIX), F.col("fullname")).alias("address"),
        _email_from(F.col("fullname")).alias("email"), phone.alias("phone"),
    )


def derive_vendor_contacts(names: DataFrame) -> DataFrame:
    """From (id, name): an empty description, address and email as for customers, one phone."""
    return names.select(
        "id", "name", F.lit("").alias("description"),
        F.concat(F.lit(CONTACT_ADDRESS_PREFIX), F.col("name")).alias("address"),
        _email_from(F.col("name")).alias("email"), F.lit(VENDOR_PHONE).alias("phone"),
    )


def customer_contacts_derive(t: Tables) -> DataFrame:
    """Contact fields the loader would derive for every account's full name."""
    return derive_customer_contacts(t["customer_account"].select("id", "fullname"))


CUSTOMER_CONTACTS_DERIVE_SQL = """
SELECT id, fullname,
       CASE WHEN strpos(fullname, ' ') > 0 THEN substr(fullname, 1, strpos(fullname, ' ') - 1) ELSE '' END AS firstname,
       CASE WHEN strpos(fullname, ' ') > 0 THEN substr(fullname, strpos(fullname, ' ') + 1) ELSE fullname END AS lastname,
       'address of ' || fullname AS address, replace(fullname, ' ', '_') || '@mail.ru' AS email,
       substr('+7495' || CAST(id AS VARCHAR) || '123456', 1, 12) AS phone
FROM customer_account
"""

PRODUCT_SEARCH_TEXT_SQL = """
WITH j AS (SELECT id, name, description,
                  CASE WHEN json_valid(specifications) AND json_type(specifications) = 'OBJECT'
                       THEN CAST(specifications AS JSON) END AS s
           FROM product)
SELECT id, concat_ws(' ', name, description,
                     CASE WHEN json_type(s, '$.style') = 'VARCHAR' THEN json_extract_string(s, '$.style') END,
                     CASE WHEN json_type(s, '$.material') = 'VARCHAR' THEN json_extract_string(s, '$.material') END)
       AS search_text
FROM j
"""
