"""Star schema definitions for the retail data warehouse."""

from collections.abc import Sequence
from dataclasses import replace

from starmart.loading.star import (
    Calendar,
    LookupTable,
    Dimension,
    Fact,
    HeaderLink,
    Star,
)
from starmart.operators.dimensions import Lookup
from starmart.retail.source import LINE_NET, ORDER_DATES

BRAND = Lookup(
    "brands", on="brand_id", key="brand_id", columns={"brand_name": "brand_name"}
)
CATEGORY = Lookup(
    "categories",
    on="category_id",
    key="category_id",
    columns={"category_name": "category_name", "parent_category_id": "parent_id"},
)
PARENT_CATEGORY = Lookup(
    "categories",
    on="parent_category_id",
    key="category_id",
    columns={"parent_category_name": "category_name"},
)

PRODUCT = Dimension(
    "dim_product",
    source="products",
    natural_key="product_id",
    key="product_key",
    lookups=(BRAND, CATEGORY, PARENT_CATEGORY),
)
PLAIN_PRODUCT = replace(PRODUCT, lookups=())
CUSTOMER = Dimension("dim_customer", "shop_customers", "customer_id", "customer_key")
STORE = Dimension("dim_store", "stores", "store_id", "store_key")
STAFF = Dimension("dim_staff", "staff", "staff_id", "staff_key")
DATES = Calendar("dim_date", "shop_orders", ORDER_DATES)
DICTIONARIES = LookupTable("dim_brand", "brands"), LookupTable(
    "dim_category", "categories"
)
ORDER_CODES = Dimension("dim_order_code", "order_codes", "codes", "code_key")
CUSTOMER_HISTORY = Dimension(
    "dim_customer_history", "customer_versions", "version", "customer_version_key"
)


def build_sales_star(
    product_dim: Dimension,
    order_dimensions: Sequence[Dimension],
    *,
    order_fact: bool = False,
    calendar: bool = False,
) -> Star:
    """Build a star schema for line-level `fact_sales` with the given dimensions.

    Facts are partitioned by order month. `order_fact` adds `fact_orders`, the grain at which
    freight is additive.
    """
    orders = _orders(order_dimensions)
    sales = _build_sales_fact(product_dim, orders)
    dimensions = (product_dim, *order_dimensions, *([DATES] if calendar else []))
    return Star(dimensions, (orders, sales) if order_fact else (sales,))


def build_returns_star() -> Star:
    """Build a star schema containing only `fact_returns` and key-only dimensions."""
    product, *order_dims = (
        replace(dim, attributes=()) for dim in (PLAIN_PRODUCT, CUSTOMER, STORE)
    )
    return Star(
        [product, *order_dims],
        [_build_returns_fact(product, _orders(order_dims, ["order_date"]))],
    )


def _orders(dimensions: Sequence[Dimension], extra_columns: Sequence[str] = ()) -> Fact:
    return Fact(
        "fact_orders",
        source="shop_orders",
        # Keep customer_id alongside its surrogate key to distinguish unknown customers.
        columns=("order_id", "customer_id", "order_status", "freight", *extra_columns),
        dimensions={dimension.natural_key: dimension for dimension in dimensions},
        dates={f"{date_col}_key": date_col for date_col in ORDER_DATES},
        formulas={
            "days_to_ship": "datediff(shipped_date, order_date)",
            "order_month": "trunc(order_date, 'month')",
        },
        partition_by=("order_month",),
        control_totals=("freight",),
    )


def _build_sales_fact(
    product_dim: Dimension, orders: Fact, extra_columns: Sequence[str] = ()
) -> Fact:
    return Fact(
        "fact_sales",
        source="order_items",
        columns=(
            "order_id",
            "line_no",
            "quantity",
            "list_price",
            "discount",
            *extra_columns,
        ),
        dimensions={"product_id": product_dim},
        formulas={"net": LINE_NET},
        header=HeaderLink(
            orders,
            on="order_id",
            key="order_id",
            carried=("customer_id", "order_status", "days_to_ship", "order_month"),
        ),
        partition_by=("order_month",),
        control_totals=("net", "quantity"),
    )


def _build_returns_fact(product_dim: Dimension, orders: Fact) -> Fact:
    return Fact(
        "fact_returns",
        source="returns",
        columns=(
            *("slip_id", "order_id", "product_id", "return_date"),
            *("units", "refund_amount", "return_reason", "was_sold"),
        ),
        dimensions={"product_id": product_dim},
        dates={"return_date_key": "return_date"},
        formulas={
            "days_to_return": "datediff(return_date, order_date)",
            "return_month": "trunc(return_date, 'month')",
        },
        header=HeaderLink(
            orders, on="order_id", key="order_id", carried=("order_date",), sparse=True
        ),
        partition_by=("return_month",),
        control_totals=("refund_amount", "units"),
    )


def _build_stock_fact(product_dim: Dimension, store_dim: Dimension) -> Fact:
    return Fact(
        "fact_stock",
        source="month_end_stock",
        columns=("quantity", "count_date"),
        dimensions={"product_id": product_dim, "store_id": store_dim},
        dates={"month_end_key": "month_end"},
        formulas={"stock_month": "trunc(month_end, 'month')"},
        partition_by=("stock_month",),
        control_totals=("quantity",),
    )


def _build_full_star(extended: bool) -> Star:
    """Build the star schema maintained by incremental updates.

    Facts store natural keys alongside surrogate keys. This preserves IDs with no dimension match
    and lets any report written for the source run on the facts too.
    """
    product, store, *person_dims = (
        replace(dim, flags_deleted=True) for dim in (PRODUCT, STORE, STAFF, CUSTOMER)
    )
    order_dims = [store, *person_dims, *([ORDER_CODES] if extended else [])]
    extra_columns = (
        "store_id",
        "staff_id",
        "channel",
        "payment_method",
        *ORDER_DATES,
        "recorded_at",
    )
    orders = _orders(order_dims, extra_columns)
    dimensions = [product, *order_dims, *DICTIONARIES]
    facts = [orders, _build_sales_fact(product, orders, ["product_id"])]
    if not extended:
        return Star([*dimensions, DATES], facts)
    date_dim = replace(
        DATES, other_dates={"returns": "return_date", "stock_counts": "counted_at"}
    )
    facts += [_build_returns_fact(product, orders), _build_stock_fact(product, store)]
    return Star([*dimensions, date_dim, CUSTOMER_HISTORY], facts)


RETAIL_STAR = _build_full_star(extended=False)
EXTENDED_STAR = _build_full_star(extended=True)
ORDERS, SALES = RETAIL_STAR.facts
RETURNS, STOCK = EXTENDED_STAR.facts[2:]
