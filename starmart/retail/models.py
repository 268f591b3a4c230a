"""Retail semantic models: one over the source database and one over the warehouse."""

from dataclasses import replace
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.formats import as_day, as_label
from starmart.functions.numbers import AMOUNT, MONEY, or_zero
from starmart.functions.text import split_codes
from starmart.model.calendars import build_calendar_for_dates
from starmart.model.definition import Field, Import, LazyTables, Model, import_model
from starmart.model.measures import (
    Ratio,
    average,
    distinct_count,
    equals,
    maximum,
    minimum,
    row_count,
    total,
    where,
)
from starmart.model.relationships import Cardinality, Relationship
from starmart.operators.dimensions import UNKNOWN_KEY
from starmart.retail.fields import COLUMN_FIELDS, MEASURE_FIELDS, TABLE_FIELDS
from starmart.retail.source import DERIVED_AMOUNTS, ORDER_DATES, Status, line_net
from starmart.retail.star import CUSTOMER, DATES, ORDER_CODES, PRODUCT, STAFF, STORE
from starmart.scratch import materialize
from starmart.sources.database import Database

# Role-playing date dimensions: one calendar per date, so a report can slice by several at once.
ROLE_CALENDARS = {
    "order_calendar": "order_date",
    "required_calendar": "required_date",
    "shipped_calendar": "shipped_date",
}

# The shared calendar's active relationship is the order date; a measure can activate another.
BY_REQUIRED_DATE = Relationship(
    "orders.required_date", "calendar.calendar_date", active=False
)
BY_SHIPPED_DATE = Relationship(
    "orders.shipped_date", "calendar.calendar_date", active=False
)
BY_STAFF_HOME_STORE = Relationship("staff.store_id", "stores.store_id", active=False)
TAG_BRIDGE = Relationship(
    "sales.product_id", "tags.product_id", Cardinality.MANY_TO_MANY
)

RELATIONSHIPS = (
    Relationship("sales.order_id", "orders.order_id"),
    Relationship("sales.product_id", "products.product_id"),
    Relationship("returns.order_id", "orders.order_id"),
    Relationship("returns.product_id", "products.product_id"),
    Relationship("products.brand_id", "brands.brand_id"),
    Relationship("products.category_id", "categories.category_id"),
    Relationship("orders.customer_id", "customers.customer_id"),
    Relationship("orders.store_id", "stores.store_id"),
    Relationship("orders.staff_id", "staff.staff_id"),
    Relationship("orders.order_date", "calendar.calendar_date"),
    *(
        Relationship(f"orders.{date_column}", f"{calendar}.calendar_date")
        for calendar, date_column in ROLE_CALENDARS.items()
    ),
    BY_REQUIRED_DATE,
    BY_SHIPPED_DATE,
    BY_STAFF_HOME_STORE,
    TAG_BRIDGE,
)

IS_SHIPPED = equals("orders.order_status", Status.SHIPPED.value)
IS_REJECTED = equals("orders.order_status", Status.REJECTED.value)
IS_DISCOUNTED = where("sales.discount", test=lambda discount: discount > 0)
IS_LATE = where(
    "orders.shipped_date",
    "orders.required_date",
    test=lambda shipped, due: shipped > due,
)

NET = total("sales.net", AMOUNT)
GROSS = total("sales.gross", AMOUNT)
DISCOUNTS = total("sales.discount_amount", AMOUNT)
LINES = row_count("sales")
ORDERS = distinct_count("sales.order_id")

# Measures that depend only on the sales lines, so both models share their definitions.
LINE_MEASURES = {
    "net": NET,
    "gross": GROSS,
    "line_count": LINES,
    "order_count": ORDERS,
    "avg_quantity": average("sales.quantity"),
    "min_price": minimum("sales.list_price"),
    "max_price": maximum("sales.list_price"),
    "avg_line_net": Ratio(NET, LINES),
    "avg_order_value": Ratio(NET, ORDERS),
    "net_per_unit": Ratio(NET, total("sales.quantity")),
    "discount_rate": Ratio(DISCOUNTS, GROSS),
    "shown_discount_rate": Ratio(DISCOUNTS, GROSS, decimals=3),
    "discounted_net": NET.only(IS_DISCOUNTED),
}
SOURCE_MEASURES = {
    **LINE_MEASURES,
    "units": total("sales.units"),
    "customer_count": distinct_count("orders.customer_id", fact="sales"),
    "rejected_net": NET.only(IS_REJECTED),
    "late_orders": ORDERS.only(IS_LATE),
    "ordered_net": NET,
    "due_net": NET.via(BY_REQUIRED_DATE),
    "shipped_net": NET.via(BY_SHIPPED_DATE),
    "orders_placed": row_count("orders"),
    "freight": total("orders.freight", MONEY),
    "slip_count": distinct_count("returns.slip_id"),
}
WAREHOUSE_MEASURES = {
    **LINE_MEASURES,
    "units": total("sales.quantity"),
    "customer_count": distinct_count("sales.customer_id"),
    "fulfilled_net": NET.only(equals("sales.order_status", Status.SHIPPED.value)),
    "rejected_net": NET.only(equals("sales.order_status", Status.REJECTED.value)),
    "orders_placed": row_count("orders"),
    "freight": total("orders.freight", MONEY),
    "slip_count": row_count("returns"),
    "returned_units": total("returns.units"),
    "refunds": total("returns.refund_amount", MONEY),
    # Semi-additive: sums across stores and products but not over time, so query it by month.
    "closing_units": total("stock.quantity"),
}

FIELDS = {
    "orders.order_date": Field("order_day", "Order day", as_day),
    "stores.store_name": Field("store_name", "Store", as_label),
    **MEASURE_FIELDS,
    **TABLE_FIELDS,
}

MODEL_DIMENSIONS = {
    "products": PRODUCT,
    "stores": STORE,
    "staff": STAFF,
    "customers": CUSTOMER,
}
# Contact details and free text are not useful for slicing, so they are not imported.
EXCLUDED_COLUMNS = ("phone", "email", "street", "description")
# Fact tables other than sales. Each is imported with its keys and the listed columns.
OTHER_FACTS = {
    "orders": ("fact_orders", ["order_id", "freight", "days_to_ship", "order_month"]),
    "returns": (
        "fact_returns",
        [
            "units",
            "refund_amount",
            "return_reason",
            "was_sold",
            "days_to_return",
            "return_month",
        ],
    ),
    "stock": ("fact_stock", ["quantity", "count_date", "stock_month"]),
}
# Each fact's join key to the shared calendar, and its month partition column.
MAIN_DATES = {
    "sales": ("order_date_key", "order_month"),
    "orders": ("order_date_key", "order_month"),
    "returns": ("return_date_key", "return_month"),
    "stock": ("month_end_key", "stock_month"),
}


def build_source_model(source: Database) -> Model:
    """Build the model on the source's natural keys. It needs no load and keeps unmatched IDs."""

    def build_sales() -> DataFrame:
        lines_df = source["order_items"].selectExpr("*", *DERIVED_AMOUNTS)
        return lines_df.withColumns({"net": line_net(), "units": or_zero("quantity")})

    @cache
    def get_date_bounds() -> DataFrame:
        bounds = (
            F.struct(*(agg(name).alias(name) for name in ORDER_DATES))
            for agg in (F.min, F.max)
        )
        bounds_df = source["shop_orders"].agg(F.array(*bounds).alias("ends"))
        return materialize(bounds_df.select(F.inline("ends")))

    def build_calendar(*date_columns: str) -> DataFrame:
        return build_calendar_for_dates(get_date_bounds(), date_columns)

    def build_tags() -> DataFrame:
        tag = F.explode(split_codes("tags", ";")).alias("tag")
        return source["products"].select("product_id", tag)

    builders = {
        "sales": build_sales,
        "orders": lambda: source["shop_orders"].withColumn(
            "order_year", F.year("order_date")
        ),
        "returns": lambda: source["return_slips"],
        "products": lambda: source["products"],
        "brands": lambda: source["brands"],
        "categories": lambda: source["categories"],
        "customers": lambda: source["shop_customers"],
        "stores": lambda: source["stores"],
        "staff": lambda: source["staff"],
        "tags": build_tags,
        "calendar": partial(build_calendar, *ORDER_DATES),
        **{
            name: partial(build_calendar, column)
            for name, column in ROLE_CALENDARS.items()
        },
    }
    return Model(
        LazyTables(builders), RELATIONSHIPS, SOURCE_MEASURES, FIELDS
    ).hiding_internals()


def build_warehouse_model(warehouse: Database, sales_rows: str = "true") -> Model:
    """Build the model from the available star schema tables, filtering sales by `sales_rows`.

    Unknown members are not imported, so unresolved sales appear under null rather than a label.
    """
    imports = {"sales": Import("fact_sales", ("*", *DERIVED_AMOUNTS), sales_rows)}
    fact_keys = {"sales": _key_columns(warehouse["fact_sales"])}
    for name, (table, columns) in OTHER_FACTS.items():
        if table in warehouse:
            fact_keys[name] = _key_columns(warehouse[table])
            imports[name] = Import(table, [*fact_keys[name], *columns])

    relationships = []
    for name, dimension in {**MODEL_DIMENSIONS, "order_codes": ORDER_CODES}.items():
        if dimension.name in warehouse:
            key, dim_df = dimension.key, warehouse[dimension.name].drop(
                *EXCLUDED_COLUMNS, "codes"
            )
            imports[name] = Import(
                dimension.name, dim_df.columns, rows=f"{key} <> {UNKNOWN_KEY}"
            )
            facts = (fact for fact in fact_keys if key in fact_keys[fact])
            relationships += [
                Relationship(f"{fact}.{key}", f"{name}.{key}") for fact in facts
            ]
    if DATES.name in warehouse:
        date_import = Import(DATES.name, rows=f"date_key <> {UNKNOWN_KEY}")
        imports |= dict.fromkeys(["calendar", *ROLE_CALENDARS], date_import)
        relationships += [
            rel
            for fact in fact_keys
            for rel in _date_relationships(fact, fact_keys[fact])
        ]

    measures = {
        name: measure
        for name, measure in WAREHOUSE_MEASURES.items()
        if measure.parts[0].fact in fact_keys
    }
    return _with_column_fields(
        import_model(warehouse, imports, relationships, measures, FIELDS)
    )


def _key_columns(fact_df: DataFrame) -> list[str]:
    return [column for column in fact_df.columns if column.endswith("_key")]


def _date_relationships(fact: str, keys: list[str]) -> list[Relationship]:
    main_key, month_column = MAIN_DATES[fact]
    roles = {
        "calendar": main_key,
        **{name: f"{column}_key" for name, column in ROLE_CALENDARS.items()},
    }
    return [
        Relationship(
            f"{fact}.{key}",
            f"{calendar}.date_key",
            partitions=(
                (f"{fact}.{month_column}", f"{calendar}.month_start")
                if key == main_key
                else None
            ),
        )
        for calendar, key in roles.items()
        if key in keys
    ]


def _with_column_fields(model: Model) -> Model:
    """Apply the default column display names and formats, and hide ID, key and partition columns."""
    fields = {}
    for table, df in model.tables.items():
        for column in df.columns:
            if column in COLUMN_FIELDS:
                fields[f"{table}.{column}"] = COLUMN_FIELDS[column]
            elif column.endswith(("_id", "_key", "_month")):
                fields[f"{table}.{column}"] = Field(hidden=True)
    return replace(model, fields=fields | model.fields)
