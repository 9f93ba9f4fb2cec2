"""Ready-to-run jobs: each reads the shop's tables from a folder and runs one query.

Every job takes ``(spark, folder)`` plus keyword arguments.  The defaults are the
standard demonstration arguments (for example the city of city id 1, priced on
2023-06-30) so a job can be launched without arguments; pass your own to ask
another question.  Jobs that publish tables write them below the session's shared
checkpoint folder (see :mod:`stockroom.sources.storage`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans import (
    analytics, catalogue, customers, demand, enrich, facets, feed, fulfilment, generate, loads, orders, prices, quality, reports,
    sales, sql_functions, text_search,
)
from stockroom.schema import TABLE_NAMES
from stockroom.sources.storage import TableSet, run_folder, write_table
from stockroom.sources.tables import Tables
from stockroom.streaming import orders as stream_orders

#: Standard pricing day of the catalogue demonstrations.
CATALOGUE_DAY = "2023-06-30"
#: Standard pricing day of the order demonstrations.
ORDERS_DAY = "2023-12-31"
#: Standard demonstration category and colour.
GIRLS_CLOTHES = "Одежда для девочек"
BLUE = "синий"


def city_name(t: Tables, city_id: int) -> str | None:
    """Name of a city id, looked up in the fixed-size bin table."""
    row = (
        t["storage_bin"].where(F.col("cityid") == F.lit(city_id))
        .select("cityname").orderBy("cityname").limit(1).first()
    )
    return None if row is None else row[0]


def _city(t: Tables, city: str | None, city_id: int) -> str | None:
    return city if city is not None else city_name(t, city_id)


def city_stock(spark: SparkSession, folder: str, city: str | None = None, city_id: int = 1,
               product_id: int = 0, as_of=CATALOGUE_DAY, price_mode: str = "latest") -> DataFrame:
    """Offers stocked in a city (default: the city of id 1) with units and price in force."""
    t = Tables(spark, folder)
    return catalogue.city_stock(t, _city(t, city, city_id), product_id, as_of, price_mode)


def category_subtree(spark: SparkSession, folder: str, name: str = "Обувь") -> DataFrame:
    """A category name's nodes and all their descendants."""
    return catalogue.category_subtree(Tables(spark, folder), name)


def category_listing(spark: SparkSession, folder: str, city: str | None = None, city_id: int = 1,
                     category: str = GIRLS_CLOTHES, as_of=CATALOGUE_DAY, count_per_link: bool = False,
                     price_mode: str = "latest") -> DataFrame:
    """Offers of a category subtree stocked in a city, with units and price in force."""
    t = Tables(spark, folder)
    return catalogue.category_listing(t, _city(t, city, city_id), category, as_of, count_per_link, price_mode)


def product_search(spark: SparkSession, folder: str, category: str | None = GIRLS_CLOTHES,
                   colour: str | None = BLUE, max_price=1000, as_of=CATALOGUE_DAY,
                   **filters) -> DataFrame:
    """Faceted search; defaults search girls' clothing in blue up to 1000."""
    return catalogue.product_search(
        Tables(spark, folder), category=category, colour=colour, max_price=max_price,
        as_of=as_of, **filters,
    )


def product_search_page(spark: SparkSession, folder: str, by_name=None, by_price=True,
                        by_vendor=None, page: int = 2, per_page: int = 20,
                        as_of=CATALOGUE_DAY, **filters) -> DataFrame:
    """One page of the faceted search sorted by the chosen flags (default: by price, page 2 of 20)."""
    return catalogue.product_search_page(
        Tables(spark, folder), by_name=by_name, by_price=by_price, by_vendor=by_vendor,
        page=page, per_page=per_page, as_of=as_of, **filters,
    )


def listing_below_price_with_size(spark: SparkSession, folder: str, city: str | None = None,
                                  city_id: int = 1, category: str = GIRLS_CLOTHES,
                                  as_of=CATALOGUE_DAY, below=1000) -> DataFrame:
    """Category listing rows below a price, with each product's size and age."""
    t = Tables(spark, folder)
    return catalogue.listing_below_price_with_size(t, _city(t, city, city_id), category, as_of, below)


# ---------------------------------------------------------------- prices and stock

def price_as_of(spark: SparkSession, folder: str, as_of=CATALOGUE_DAY) -> DataFrame:
    """Every offer's price in force on a day."""
    return prices.price_as_of(Tables(spark, folder), as_of)


def price_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each offer's price history ranked newest first."""
    return prices.price_rank(Tables(spark, folder))


def stock_by_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Units of every offer over all bins."""
    return prices.stock_by_offer(Tables(spark, folder))


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each offer's daily prices with the change against the previous one."""
    return prices.price_change_log(Tables(spark, folder))


def stock_value_by_city(spark: SparkSession, folder: str, as_of=CATALOGUE_DAY) -> DataFrame:
    """Units and value of stock per city at the prices in force."""
    return prices.stock_value_by_city(Tables(spark, folder), as_of)


# ---------------------------------------------------------------- reports

def _product(t: Tables, product_id: int):
    return t["product"].where(F.col("id") == F.lit(product_id)).first()


def products_by_age_size(spark: SparkSession, folder: str, category_id: int | None = None,
                         age: str | None = None, size: str | None = None,
                         like_product: int = 1) -> DataFrame:
    """Defaults take the category, size and age of product ``like_product``."""
    t = Tables(spark, folder)
    if category_id is None or age is None or size is None:
        p = _product(t, like_product)
        attr = (
            t["product_attr"].where((F.col("kind") == "size") & (F.col("code") == F.lit(p["productsizeid"])))
            .select("name", "age").first()
        )
        category_id = p["category_ids"][0] if category_id is None else category_id
        size = attr["name"] if size is None else size
        age = attr["age"] if age is None else age
    return reports.products_by_age_size(t, category_id, age, size)


def product_availability(spark: SparkSession, folder: str, city_id: int = 1, vendor_id: int = 7,
                         product_name: str | None = None) -> DataFrame:
    """Bins in a city holding a vendor's product of an exact name (default: product 1's name, vendor 7)."""
    t = Tables(spark, folder)
    name = product_name if product_name is not None else _product(t, 1)["name"]
    return reports.product_availability(t, city_id, vendor_id, name)


def warehouse_addresses(spark: SparkSession, folder: str, city_id: int = 1, name: str | None = None) -> DataFrame:
    """Addresses of a city's sites carrying a site name (default: site 1's name)."""
    t = Tables(spark, folder)
    if name is None:
        name = (
            t["storage_bin"].where(F.col("warehouseid") == 1).select("warehousename")
            .orderBy("warehousename").first()[0]
        )
    return reports.warehouse_addresses(t, city_id, name)


def stores_with_product(spark: SparkSession, folder: str, city_id: int = 1,
                        product_name: str | None = None) -> DataFrame:
    """Stores in a city with units of a product of an exact name."""
    t = Tables(spark, folder)
    name = product_name if product_name is not None else _product(t, 1)["name"]
    return reports.stores_with_product(t, city_id, name)


def product_bins(spark: SparkSession, folder: str, city_id: int = 1, warehouse_id: int = 1,
                 product_id: int = 1) -> DataFrame:
    """Bins of one site that hold a product."""
    return reports.product_bins(Tables(spark, folder), city_id, warehouse_id, product_id)


def product_vendors(spark: SparkSession, folder: str, product_id: int = 1) -> DataFrame:
    """Vendors with a price row for a product."""
    return reports.product_vendors(Tables(spark, folder), product_id)


def vendor_products(spark: SparkSession, folder: str, vendor_id: int = 7) -> DataFrame:
    """Products with a price row from a vendor."""
    return reports.vendor_products(Tables(spark, folder), vendor_id)


def store_assortment(spark: SparkSession, folder: str, city_id: int = 1, warehouse_id: int = 1,
                     as_of=CATALOGUE_DAY) -> DataFrame:
    """A site's price list on a day."""
    return reports.store_assortment(Tables(spark, folder), city_id, warehouse_id, as_of)


def vendor_stock_report(spark: SparkSession, folder: str, vendor_id: int = 7) -> DataFrame:
    """One vendor's stock in every city, site and bin."""
    return reports.vendor_stock_report(Tables(spark, folder), vendor_id)


def store_stock_report(spark: SparkSession, folder: str, city_id: int = 1, warehouse_id: int = 1) -> DataFrame:
    """All stock at one site, bin by bin."""
    return reports.store_stock_report(Tables(spark, folder), city_id, warehouse_id)


def order_details(spark: SparkSession, folder: str, order_id: int | None = None) -> DataFrame:
    """Defaults to the order of the first stored line that carries product 1."""
    t = Tables(spark, folder)
    if order_id is None:
        order_id = t["order_line"].where(F.col("productid") == 1).select("salesorderid").first()[0]
    return reports.order_details(t, order_id)


def customer_orders(spark: SparkSession, folder: str, customer_id: int = 1) -> DataFrame:
    """Orders whose current version belongs to a customer."""
    return reports.customer_orders(Tables(spark, folder), customer_id)


# ---------------------------------------------------------------- enrichment and text

def product_name_build(spark: SparkSession, folder: str) -> DataFrame:
    """Display names and product codes built from attributes and ids."""
    return enrich.product_name_build(Tables(spark, folder))


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Full path name and depth of every category reachable from a root."""
    return enrich.category_paths(Tables(spark, folder))


def product_search_text(spark: SparkSession, folder: str) -> DataFrame:
    """One searchable text per product."""
    return enrich.product_search_text(Tables(spark, folder))


def customer_name_split(spark: SparkSession, folder: str) -> DataFrame:
    """First and last name fields split from each full name."""
    return enrich.customer_name_split(Tables(spark, folder))


def product_spec_filter(spark: SparkSession, folder: str, wanted: dict | None = None) -> DataFrame:
    """Products whose specifications hold the wanted key values."""
    return text_search.product_spec_filter(Tables(spark, folder), wanted or {"packageheight": 15})


def product_spec_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Specifications as typed columns."""
    return text_search.product_spec_columns(Tables(spark, folder))


def product_term_index(spark: SparkSession, folder: str) -> DataFrame:
    """Inverted index of description terms with positions."""
    return text_search.product_term_index(Tables(spark, folder))


def product_text_search(spark: SparkSession, folder: str, query: str = "Тёплый КАПЮШОНОМ") -> DataFrame:
    """Products whose description contains every query term."""
    return text_search.product_text_search(Tables(spark, folder), query)


# ---------------------------------------------------------------- analytics

def category_closure(spark: SparkSession, folder: str) -> DataFrame:
    """All ancestor-descendant pairs of the category tree."""
    return analytics.category_closure(Tables(spark, folder))


def category_stock_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Products and units in stock per category subtree."""
    return analytics.category_stock_rollup(Tables(spark, folder))


def category_sales_month(spark: SparkSession, folder: str) -> DataFrame:
    """Units and lines sold per category subtree and month."""
    return analytics.category_sales_month(Tables(spark, folder))


def vendor_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and gross value sold per vendor."""
    return analytics.vendor_sales_summary(Tables(spark, folder))


def top_products_by_city_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k products shipped most per city and month."""
    return analytics.top_products_by_city_month(Tables(spark, folder), k)


def shipment_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Units ordered against units delivered per sold order."""
    return analytics.shipment_fulfilment(Tables(spark, folder))


def duplicate_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts sharing an email key."""
    return analytics.duplicate_customer_emails(Tables(spark, folder))


def approx_buyers_per_product(spark: SparkSession, folder: str, rsd: float | None = None) -> DataFrame:
    """Distinct buyers per product (exact, or a sketch with ``rsd``)."""
    return analytics.approx_buyers_per_product(Tables(spark, folder), rsd)


def line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of sold line value per month."""
    return analytics.line_value_quantiles(Tables(spark, folder))


# ---------------------------------------------------------------- orders

def resolve_line_costs(spark: SparkSession, folder: str, as_of=ORDERS_DAY) -> DataFrame:
    """Each line's unit cost to charge and its source."""
    return orders.resolve_line_costs(Tables(spark, folder), as_of)


def price_order_lines(spark: SparkSession, folder: str, as_of=ORDERS_DAY) -> DataFrame:
    """Each line's discount and price."""
    return orders.price_order_lines(Tables(spark, folder), as_of)


def order_totals(spark: SparkSession, folder: str, as_of=ORDERS_DAY, out: str | None = None,
                 total_mode: str = "full") -> DataFrame:
    """Write the current-orders table with recomputed price and total; return the totals."""
    out = out or run_folder(spark, "order_totals")
    written = write_table(orders.orders_with_totals(Tables(spark, folder), as_of, total_mode), f"{out}/current_orders",
                          sort_within=["id"])
    return written.select("id", "ordernumber", "price", "total")


def order_purge_cancelled(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish shop_order and order_line without cancelled orders, as one version."""
    out = out or run_folder(spark, "order_purge_cancelled")
    kept_orders, kept_lines = orders.purge_cancelled(Tables(spark, folder))
    published = TableSet(spark, out)
    published.publish({"shop_order": kept_orders, "order_line": kept_lines})
    return published.table("order_line").distinct()


def shipment_classify(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write classified shipment lines partitioned by kind; invalid lines stay visible."""
    out = out or run_folder(spark, "shipment_classify")
    classified = orders.classify_shipments(Tables(spark, folder))
    written = write_table(classified, f"{out}/shipment_line", partition_by=["kind"])
    return written.select(*classified.columns)


# ---------------------------------------------------------------- loads and storage

def master_data_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load, validate and write the fixed master tables; report counts."""
    return loads.master_data_load(Tables(spark, folder), out or run_folder(spark, "master_data_load"))


def catalogue_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load products, prices and stock with quarantine; report counts."""
    return loads.catalogue_load(Tables(spark, folder), out or run_folder(spark, "catalogue_load"))


def order_line_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load order lines with quarantine; return the written lines."""
    return loads.order_line_load(Tables(spark, folder), out or run_folder(spark, "order_line_load"))


def order_changes_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the order change feed into a current-orders table."""
    out = out or run_folder(spark, "order_changes_upsert")
    return loads.upsert_order_changes(spark, Tables(spark, folder)["shop_order"], out)


def customer_insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts inserted in arrival order, skipping clashes on id or email."""
    return loads.customer_insert_ignore(Tables(spark, folder))


def customer_number_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free numbers in order of registration."""
    return loads.customer_number_assign(Tables(spark, folder))


def vendor_seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the vendor table from the shop's seed files; a file that is sent again adds nothing."""
    vendors = loads.vendor_seed_load(spark.read.parquet(f"{folder}/seed_file.parquet"))
    return write_table(vendors, f"{run_folder(spark, 'vendor-seed-load')}/maker")


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every table."""
    return loads.table_row_counts(Tables(spark, folder))


def bin_id_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest bin id per site and overall."""
    return loads.bin_id_bounds(Tables(spark, folder))


def snapshot_export_restore(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export every table with a manifest, restore and verify."""
    return loads.snapshot_export_restore(Tables(spark, folder), out or run_folder(spark, "snapshot"))


def table_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the product table under its schema and read it back."""
    return loads.table_roundtrip(Tables(spark, folder), out or run_folder(spark, "table_roundtrip"))


def product_enrich(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the product table with rule-based specifications and descriptions.

    Returns the specification fields and description read back from the written table.
    """
    out = out or run_folder(spark, "product_enrich")
    t = Tables(spark, folder)
    written = write_table(enrich.rewrite_products(enrich.enriched_products(t)), f"{out}/product",
                          sort_within=["id"])
    specs = text_search.product_spec_columns(t.with_table("product", written))
    return specs.join(written.select("id", "description"), "id")


def assign_categories(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the product-category link table derived from the product types."""
    out = out or run_folder(spark, "assign_categories")
    t = Tables(spark, folder)
    return write_table(enrich.type_category_links(t["product"], t["product_attr"]), f"{out}/product_category")


# ---------------------------------------------------------------- data quality

def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Key values carried by more than one row."""
    return quality.check_unique(Tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """References pointing to no row."""
    return quality.check_foreign_keys(Tables(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts and quantities outside their ranges."""
    return quality.check_ranges(Tables(spark, folder))


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL, length and precision violations."""
    return quality.check_columns(Tables(spark, folder))


def check_enums(spark: SparkSession, folder: str) -> DataFrame:
    """Labels outside their lists."""
    return quality.check_enums(Tables(spark, folder))


def check_type_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category links not allowed for the product's type."""
    return quality.check_type_categories(Tables(spark, folder))


def quality_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every violation; publish the tables only when there is none.

    Returns one row per (check_name, table_name, rule) with its violation count and
    whether the batch was published; a clean batch gives one row that says so.
    """
    out = out or run_folder(spark, "quality_audit")
    t = Tables(spark, folder)
    violations = write_table(quality.all_violations(t), f"{out}/violations", partition_by=["check_name"])
    summary = violations.groupBy("check_name", "table_name", "rule").agg(F.count("*").alias("violations"))
    clean = violations.isEmpty()
    if clean:
        TableSet(spark, f"{out}/published").publish({n: t[n] for n in TABLE_NAMES})
    if clean:
        summary = spark.createDataFrame([("all", "all", "none broken", 0)], summary.schema)
    return summary.withColumn("published", F.lit(clean))


# ---------------------------------------------------------------- generators

def generate_sites_bins(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write generated site and bin tables; return the bins."""
    out = out or run_folder(spark, "generate_sites_bins")
    sites, bins = generate.generate_sites_bins(Tables(spark, folder))
    write_table(sites, f"{out}/sites")
    return write_table(bins, f"{out}/bins", sort_within=["binid"])


def generate_stock(spark: SparkSession, folder: str, seed: int = 1, out: str | None = None) -> DataFrame:
    """Write one seeded random offer per bin; return the stock."""
    out = out or run_folder(spark, "generate_stock")
    return write_table(generate.generate_stock(Tables(spark, folder), seed), f"{out}/bin_stock")


def generate_products(spark: SparkSession, folder: str, n: int = 1000, seed: int = 1,
                      as_of="2023-01-01", out: str | None = None) -> DataFrame:
    """Write generated products, their offers, prices and category links; return the products."""
    out = out or run_folder(spark, "generate_products")
    products, links = generate.generate_products(Tables(spark, folder), n, seed, as_of)
    written = write_table(products, f"{out}/generated")
    write_table(written.select("id", "productcode", "name", "producttypeid", "season", "productsizeid", "colorid"),
                f"{out}/product")
    write_table(written.select("vendorid", F.col("id").alias("productid")), f"{out}/product_vendor")
    write_table(written.select("vendorid", F.col("id").alias("productid"), "unitcost", "fromdate"),
                f"{out}/offer_price")
    write_table(links, f"{out}/product_category")
    return written


def generate_orders(spark: SparkSession, folder: str, n: int | None = None, seed: int = 1,
                    out: str | None = None) -> DataFrame:
    """Write generated order headers and lines; return the headers.

    By default as many orders are generated as the order feed holds, so the run
    grows with the data it is modelled on.
    """
    out = out or run_folder(spark, "generate_orders")
    t = Tables(spark, folder)
    n = n if n is not None else t["shop_order"].select("id").distinct().count()
    lines = write_table(generate.generate_order_lines(t, n, seed), f"{out}/order_line")
    return write_table(generate.generate_order_headers(t, n, seed, lines), f"{out}/shop_order", sort_within=["id"])


# ---------------------------------------------------------------- streams

def order_current_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current state per order from the change feed read as a stream."""
    return stream_orders.order_current_stream(spark, folder, out or run_folder(spark, "order_current_stream"))


def order_status_daily_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct status changes and orders per day and status, from a stream."""
    return stream_orders.order_status_daily_stream(spark, folder, out or run_folder(spark, "order_status_daily"))


def order_line_stream_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Order lines loaded from a stream exactly once per key."""
    return stream_orders.order_line_stream_load(spark, folder, out or run_folder(spark, "order_line_stream"))


def sql_catalogue_functions(spark: SparkSession, folder: str, city: str | None = None, city_id: int = 1,
                            category: str = GIRLS_CLOTHES, as_of=CATALOGUE_DAY) -> DataFrame:
    """Register the catalogue as SQL table functions and run a nested, joined SQL call."""
    t = Tables(spark, folder)
    return sql_functions.sql_catalogue_demo(spark, t, _city(t, city, city_id), category, as_of)


def customer_contacts_derive(spark: SparkSession, folder: str) -> DataFrame:
    """Name parts, address, email and phone the loader derives from each account's full name."""
    return enrich.customer_contacts_derive(Tables(spark, folder))


def stock_after_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Units per offer and bin after the recorded shipments moved them."""
    return orders.stock_after_shipments(Tables(spark, folder))


def price_list_changes(spark: SparkSession, folder: str, from_day="2023-01-01", to_day=CATALOGUE_DAY) -> DataFrame:
    """Offers whose price in force changed between two days, with both prices."""
    return prices.price_list_changes(Tables(spark, folder), from_day, to_day)


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month: orders reaching each lifecycle status and mean hours to delivery."""
    return analytics.order_status_funnel(Tables(spark, folder))


# ---------------------------------------------------------------- legacy answers

def city_stock_global_latest(spark: SparkSession, folder: str) -> DataFrame:
    """City stock of the offers priced on the newest price date of the whole listing alone."""
    return city_stock(spark, folder, price_mode="global_latest")


def category_listing_per_link(spark: SparkSession, folder: str) -> DataFrame:
    """Category listing that counts a product's stock once for each of its links into the subtree."""
    return category_listing(spark, folder, count_per_link=True)


def order_totals_old_price(spark: SparkSession, folder: str) -> DataFrame:
    """Order totals that add the price stored before the update."""
    return order_totals(spark, folder, total_mode="old_price")


# ---------------------------------------------------------------- demand and upkeep

def order_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in each status at the end of every day."""
    return demand.order_backlog_daily(Tables(spark, folder))


def also_bought_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The products most often bought in the same orders as each product."""
    return demand.also_bought_products(Tables(spark, folder), k)


def slow_stock_report(spark: SparkSession, folder: str, as_of=ORDERS_DAY, days: int = 180) -> DataFrame:
    """Stocked offers that nobody bought in the last ``days`` days."""
    return demand.slow_stock_report(Tables(spark, folder), as_of, days)


def new_order_price_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Present and next price of each line of the orders still to be confirmed."""
    return demand.new_order_price_outlook(Tables(spark, folder))


def search_facet_counts(spark: SparkSession, folder: str, as_of=CATALOGUE_DAY) -> DataFrame:
    """Products, offers and price range behind each search filter value in every city."""
    return facets.search_facet_counts(Tables(spark, folder), as_of)


def order_line_cost_freeze(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the order lines with missing costs of confirmed orders filled; return the costs."""
    out = out or run_folder(spark, "order_line_cost_freeze")
    written = write_table(orders.order_line_cost_freeze(Tables(spark, folder)), f"{out}/order_line")
    return written.select("salesorderid", "orderline", "productid", "vendorid", "unitcost", "fixed_on")


def customer_merge_duplicates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write customers and orders with accounts of one email merged; return the kept accounts."""
    return customers.customer_merge_duplicates(Tables(spark, folder), out or run_folder(spark, "customer_merge"))


# ---------------------------------------------------------------- search and feed

def product_spec_contains(spark: SparkSession, folder: str, wanted: dict | None = None) -> DataFrame:
    """Products whose specifications contain a JSON document; by default those to be washed at 30 degrees."""
    return text_search.product_spec_contains(Tables(spark, folder), {"care": {"wash": 30}} if wanted is None else wanted)


def product_search_ranked(spark: SparkSession, folder: str, query: str = "тёплый комбинезон с капюшоном") -> DataFrame:
    """Products with any word of the query, most relevant first."""
    return text_search.product_search_ranked(Tables(spark, folder), query)


def product_search_typos(spark: SparkSession, folder: str, query: str = "комбенизон сний") -> DataFrame:
    """Products whose name holds every word of the query, typing errors forgiven."""
    return text_search.product_search_typos(Tables(spark, folder), query)


def catalogue_feed(spark: SparkSession, folder: str, as_of=CATALOGUE_DAY, out: str | None = None) -> DataFrame:
    """Write one JSON document for each product on sale, one a line; return them."""
    path = f"{out or run_folder(spark, 'catalogue_feed')}/products"
    documents = feed.catalogue_feed(Tables(spark, folder), as_of)
    documents.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(documents.schema).json(path)


# ---------------------------------------------------------------- fulfilment

def order_pick_allocation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the pick list of the open orders and their shortages; return both."""
    out = out or run_folder(spark, "order_pick_allocation")
    picks = write_table(fulfilment.order_pick_allocation(Tables(spark, folder)), f"{out}/allocation")
    listed = write_table(picks.where("binid is not null"), f"{out}/pick_list")
    return listed.unionByName(write_table(picks.where("binid is null"), f"{out}/shortages"))


def shipment_documents(spark: SparkSession, folder: str, shipdate="2024-01-01", out: str | None = None) -> DataFrame:
    """Write headers and lines of the shipments that the pick list calls for; return the lines."""
    out = out or run_folder(spark, "shipment_documents")
    picks = order_pick_allocation(spark, folder, f"{out}/picks")
    headers, lines = fulfilment.shipment_documents(Tables(spark, folder), picks, shipdate)
    write_table(headers, f"{out}/shipment_header")
    return write_table(lines, f"{out}/shipment_line")


def store_restock_plan(spark: SparkSession, folder: str, as_of=ORDERS_DAY, days: int = 90) -> DataFrame:
    """Transfers from depots that let each store cover its recent sales."""
    return fulfilment.store_restock_plan(Tables(spark, folder), as_of, days)


def courier_slot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and units by city and delivery slot."""
    return fulfilment.courier_slot_load(Tables(spark, folder))


def pickup_shelf_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The most orders waiting at once, by pickup site and day."""
    return fulfilment.pickup_shelf_peak(Tables(spark, folder))


# ---------------------------------------------------------------- sales

def offer_demand_forecast(spark: SparkSession, folder: str, weight: float = 0.3, month="2024-01-01") -> DataFrame:
    """Next month's expected sales of each offer."""
    return sales.offer_demand_forecast(Tables(spark, folder), weight, month)


def offer_abc_classes(spark: SparkSession, folder: str, a: int = 80, b: int = 95) -> DataFrame:
    """Offers classed by their share of all revenue."""
    return sales.offer_abc_classes(Tables(spark, folder), a, b)


def order_audit_sample(spark: SparkSession, folder: str, interval: int = 100_000, start: int = 50_000) -> DataFrame:
    """Orders to audit, picked in proportion to their value."""
    return sales.order_audit_sample(Tables(spark, folder), interval, start)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """New buyers of each month and how many of them return in later ones."""
    return sales.customer_cohort_retention(Tables(spark, folder))
