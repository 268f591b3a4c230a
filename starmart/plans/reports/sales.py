"""Sales reports built on the semantic model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import WEEK
from starmart.functions.numbers import MONEY, amount, or_zero, ratio
from starmart.model import reports
from starmart.model.evaluation import evaluate
from starmart.model.measures import where
from starmart.model.time_series import TimeSeries
from starmart.operators.hierarchy import subtree_totals
from starmart.plans.common import open_model
from starmart.scratch import materialize


def report_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales by year, state and store, with subtotals and a grand total.

    Distinct customers are recomputed at each level, so a customer of two stores counts once in
    any total that covers both.
    """
    levels = ["orders.order_year", "stores.state_code", "orders.store_id"]
    measures = ["net", "line_count", "customer_count"]
    return reports.subtotals(open_model(spark, source_dir), measures, levels)


def report_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute a sales cube for a dashboard's year, channel and brand slicers."""
    dimensions = ["orders.order_year", "orders.channel", "products.brand_id"]
    measures = ["net", "line_count", "order_count"]
    return reports.cube(open_model(spark, source_dir), measures, dimensions)


def report_matrix(
    spark: SparkSession,
    source_dir: str,
    years: Sequence[int] = (2021, 2022, 2023, 2024),
) -> DataFrame:
    """Build a crosstab of sales by brand and category, with a column per year and a total."""
    row_dimensions = ["products.brand_id", "products.category_id"]
    return reports.crosstab(
        open_model(spark, source_dir), "net", row_dimensions, "orders.order_year", years
    )


def report_top_n(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` products by units sold, per store and overall, including ties."""
    model = open_model(spark, source_dir)
    top_products = reports.top_n(
        model, "units", "sales.product_id", n, ["orders.store_id"]
    )
    return top_products.join(model.tables["products"], "product_id", "left").select(
        *("is_overall", "store_id", "product_id", "product_name", "units"),
        F.col("rank").alias("sales_rank"),
        F.col("share").alias("unit_share"),
    )


def report_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report weekly sales by brand, gap-filling weeks without sales so they appear in charts."""
    model = open_model(spark, source_dir)
    series = TimeSeries(
        model, "order_calendar", WEEK, "week_start", ["products.brand_id"]
    )
    return series.trend("line_count", "net", "avg_line_net")


def team_sales(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Compare each team's yearly sales with its combined target, including indirect reports."""
    model = open_model(spark, source_dir)
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    in_year = where(
        "orders.order_date", test=lambda day: day.between(year_start, year_end)
    )
    staff_sales = evaluate(model, ["net"], ["orders.staff_id"], [in_year])
    staff = materialize(
        model.tables["staff"]
        .join(staff_sales, "staff_id", "left")
        .select(
            "staff_id", "manager_id", "yearly_target", amount("net").alias("own_net")
        )
    )
    measures = {
        "team_size": F.lit(1).cast("bigint"),
        "team_net": F.col("own_net"),
        "team_target": or_zero("yearly_target").cast(MONEY),
    }
    team_totals = subtree_totals(staff, "staff_id", "manager_id", measures)
    attainment = ratio("team_net", "team_target").alias("attainment")
    return staff.join(team_totals, "staff_id").select(
        "staff_id", "own_net", *measures, attainment
    )


def category_tree_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales for each category subtree. Products can belong to a category at any level.

    Sales without a known category are reported in a separate row with a null `category_id`.
    """
    model = open_model(spark, source_dir)
    category_sales = evaluate(model, ["line_count", "net"], ["categories.category_id"])
    categories = materialize(
        model.tables["categories"]
        .join(category_sales, "category_id", "full")
        .withColumns({"own_lines": or_zero("line_count"), "own_net": amount("net")})
        .drop("line_count", "net")
    )
    measures = {"branch_lines": F.col("own_lines"), "branch_net": F.col("own_net")}
    categorized = categories.where("category_id IS NOT NULL")
    branch_totals = subtree_totals(categorized, "category_id", "parent_id", measures)
    uncategorized = categories.where("category_id IS NULL").withColumns(measures)
    return categorized.join(branch_totals, "category_id").unionByName(uncategorized)
