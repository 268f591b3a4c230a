"""Star schema and semantic model for a second source: a wholesaler's orders and line items."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.numbers import AMOUNT
from starmart.loading.star import Calendar, Dimension, Fact, Star
from starmart.model.definition import Model
from starmart.model.evaluation import evaluate
from starmart.model.measures import distinct_count, total
from starmart.model.relationships import Relationship
from starmart.operators.dimensions import UNKNOWN_KEY, Lookup
from starmart.plans.common import open_source

CUSTOMER = Dimension(
    "customers",
    source="customer",
    natural_key="c_custkey",
    key="customer_key",
    attributes=["c_nationkey"],
    lookups=[
        Lookup(
            "nation",
            on="c_nationkey",
            key="n_nationkey",
            columns={"region": "n_regionkey"},
        ),
        Lookup(
            "region", on="region", key="r_regionkey", columns={"region_name": "r_name"}
        ),
    ],
)
ORDERS = Fact(
    "orders",
    source="orders",
    columns=["o_orderkey"],
    dimensions={"o_custkey": CUSTOMER},
    dates={"order_date_key": "o_orderdate"},
)
# This source stores monetary values as doubles. Cast them to decimals before any arithmetic.
LINE_NET = """coalesce(
    try_cast(l_extendedprice AS decimal(12,2)) * (1 - try_cast(l_discount AS decimal(4,2))), 0
)"""
LINES = Fact(
    "sales",
    source="lineitem",
    columns=["l_orderkey", "l_extendedprice", "l_discount"],
    formulas={"net": LINE_NET},
)
STAR = Star(
    [CUSTOMER, Calendar("calendar", "orders", ["o_orderdate"])], [ORDERS, LINES]
)

RELATIONSHIPS = [
    Relationship("sales.l_orderkey", "orders.o_orderkey"),
    Relationship("orders.customer_key", "customers.customer_key"),
    Relationship("orders.order_date_key", "calendar.date_key"),
]
MEASURES = {
    "net": total("sales.net", AMOUNT),
    "order_count": distinct_count("sales.l_orderkey"),
}


def regional_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the wholesaler's net sales and order count by year and customer region.

    Line items with no matching order, customer or region are kept and grouped under null.
    """
    tables = STAR.build(open_source(spark, source_dir))
    tables["customers"] = tables["customers"].where(f"customer_key <> {UNKNOWN_KEY}")
    group_by = {
        "order_year": "calendar.calendar_year",
        "region_name": "customers.region_name",
    }
    return evaluate(
        Model(tables, RELATIONSHIPS, MEASURES), ["net", "order_count"], group_by
    )
