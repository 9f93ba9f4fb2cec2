"""Declared schemas, keys and label lists of the shop's tables.

Every loader, writer and check reads these declarations, so a table's shape is
stated once.  Ids are BIGINT, money is DECIMAL(p,2), dates are DATE and change
times are TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STR = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()
TS = T.TimestampNTZType()
MONEY13 = T.DecimalType(13, 2)
MONEY15 = T.DecimalType(15, 2)
ID_LIST = T.ArrayType(T.LongType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "category_tree": _struct(("id", LONG), ("parentid", LONG), ("name", STR), ("fullname", STR)),
    "product_attr": _struct(
        ("kind", STR), ("code", LONG), ("name", STR), ("age", STR), ("category_ids", ID_LIST)
    ),
    "storage_bin": _struct(
        ("id", LONG), ("bin", STR), ("warehouseid", LONG), ("warehousename", STR),
        ("isstore", BOOL), ("address", STR), ("phone", STR), ("cityid", LONG), ("cityname", STR),
    ),
    "maker": _struct(
        ("id", LONG), ("name", STR), ("description", STR), ("address", STR),
        ("email", STR), ("phone", STR),
    ),
    "promo_code": _struct(
        ("id", LONG), ("promocode", STR), ("fromdate", DATE), ("todate", DATE),
        ("discountpercent", SHORT),
    ),
    "product": _struct(
        ("id", LONG), ("productcode", STR), ("name", STR), ("description", STR),
        ("producttypeid", LONG), ("season", STR), ("productsizeid", LONG), ("colorid", LONG),
        ("specifications", STR), ("category_ids", ID_LIST),
    ),
    "offer_price": _struct(
        ("vendorid", LONG), ("productid", LONG), ("unitcost", MONEY15), ("fromdate", DATE)
    ),
    "bin_stock": _struct(
        ("productid", LONG), ("vendorid", LONG), ("binid", LONG), ("productcount", INT)
    ),
    "customer_account": _struct(
        ("id", LONG), ("fullname", STR), ("address", STR), ("email", STR), ("phone", STR),
        ("discountpercent", SHORT), ("created_at", TS),
    ),
    "shop_order": _struct(
        ("id", LONG), ("ordernumber", STR), ("orderdate", DATE), ("orderstatus", STR),
        ("customerid", LONG), ("needdelivery", BOOL), ("deliverydate", DATE),
        ("deliverytimeinterval", STR), ("deliverycost", MONEY13), ("price", MONEY15),
        ("total", MONEY15), ("promocodeid", LONG), ("pickupwarehouseid", LONG),
        ("changed_at", TS),
    ),
    "order_line": _struct(
        ("salesorderid", LONG), ("orderline", INT), ("productid", LONG), ("vendorid", LONG),
        ("unitcost", MONEY13), ("productcount", SHORT), ("discountpercent", SHORT),
    ),
    "shipment_line": _struct(
        ("shiphdrid", LONG), ("shipnumber", STR), ("shipdate", DATE), ("fromwarehouseid", LONG),
        ("status", STR), ("shipline", INT), ("frombinid", LONG), ("productid", LONG),
        ("vendorid", LONG), ("salesorderid", LONG), ("orderline", INT), ("tobinid", LONG),
        ("productcount", INT),
    ),
}

#: Tables in load order: fixed master data first, then the growing catalogue and order data.
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

#: Fixed-size master tables; everything else grows with the business.
MASTER_TABLES: tuple[str, ...] = ("category_tree", "product_attr", "storage_bin", "maker", "promo_code")

#: Columns that identify one logical row.  Rows equal on these columns are copies of one
#: another, so de-duplicating on the key alone is exact and shuffles fewer bytes.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "bin_stock": ("productid", "vendorid", "binid"),
    "order_line": ("salesorderid", "orderline"),
    "shipment_line": ("shiphdrid", "shipline"),
}

# Label lists of the enumerated columns, in their declared order.
SEASONS = ("На любой сезон", "Зима", "Демисезон", "Весна", "Лето", "Осень")
ORDER_STATUSES = ("Новый", "Подтвержден", "Оплачен", "Доставлен", "Отменен")
DELIVERY_SLOTS = ("10:00-14:00", "14:00-18:00", "18:00-22:00")
SHIPMENT_STATUSES = ("В сборке", "У курьера", "Доставлен")

STATUS_NEW = "Новый"
STATUS_CONFIRMED = "Подтвержден"
STATUS_PAID = "Оплачен"
STATUS_DELIVERED = "Доставлен"
STATUS_CANCELLED = "Отменен"
SOLD_STATUSES = (STATUS_PAID, STATUS_DELIVERED)
SEASON_ANY = "На любой сезон"

#: Attribute kinds of product_attr and the product column holding each kind's code.
ATTR_COLUMNS = {"type": "producttypeid", "colour": "colorid", "size": "productsizeid"}
