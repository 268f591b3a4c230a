"""Display names and formats for the retail tables, columns and measures."""

from starmart.functions.formats import (
    as_count,
    as_day,
    as_digits,
    as_label,
    as_money,
    as_percent,
    as_yes_no,
)
from starmart.model.definition import Field


def _build_fields(formatter, **captions: str) -> dict[str, Field]:
    return {
        name: Field(caption=caption, format=formatter)
        for name, caption in captions.items()
    }


MEASURE_FIELDS = {
    "net": Field("net_sales", "Net sales", as_money),
    "gross": Field("gross_sales", "Gross sales", as_money),
    "shown_discount_rate": Field("discount_rate", "Discount rate", as_percent),
    **_build_fields(as_percent, discount_rate="Unrounded discount rate"),
    **_build_fields(
        as_money,
        avg_order_value="Average order value",
        avg_line_net="Average line value",
        avg_quantity="Average units per line",
        min_price="Lowest price",
        max_price="Highest price",
        net_per_unit="Net sales per unit",
        discounted_net="Discounted sales",
        rejected_net="Rejected sales",
        fulfilled_net="Sales of shipped orders",
        ordered_net="Sales by order date",
        due_net="Sales by due date",
        shipped_net="Sales by shipping date",
        freight="Freight",
        refunds="Refunds",
    ),
    **_build_fields(
        as_count,
        line_count="Order lines",
        order_count="Orders with sales",
        customer_count="Buying customers",
        units="Units sold",
        late_orders="Orders shipped late",
        orders_placed="Orders placed",
        slip_count="Return slips",
        returned_units="Units returned",
        closing_units="Units in stock at month end",
    ),
}

TABLE_FIELDS = _build_fields(
    None,
    sales="Sales",
    orders="Orders",
    returns="Returns",
    stock="Stock",
    products="Product",
    stores="Store",
    staff="Employee",
    customers="Customer",
    order_codes="Order type",
    calendar="Date",
    order_calendar="Order date",
    required_calendar="Due date",
    shipped_calendar="Shipping date",
)

# Keyed by column name; applies to every table that has the column.
COLUMN_FIELDS = {
    **_build_fields(
        as_label,
        product_name="Product",
        brand_name="Brand",
        category_name="Category",
        parent_category_name="Parent category",
        tags="Tags",
        store_name="Store",
        first_name="First name",
        last_name="Last name",
        city="City",
        state_code="State",
        zip_code="Zip code",
        status_name="Status",
        channel="Channel",
        payment_method="Payment method",
        return_reason="Reason for return",
        month_name="Month",
    ),
    **_build_fields(
        as_digits,
        model_year="Model year",
        calendar_year="Year",
        quarter_no="Quarter",
        month_no="Month number",
        day_no="Day of month",
        iso_year="ISO year",
        iso_week="ISO week",
        iso_weekday="ISO weekday",
        line_no="Line number",
        order_status="Status code",
    ),
    **_build_fields(
        as_count, days_to_ship="Days to ship", days_to_return="Days to return"
    ),
    **_build_fields(
        as_money,
        list_price="List price",
        weight_kg="Weight in kg",
        yearly_target="Yearly target",
    ),
    **_build_fields(as_percent, discount="Discount"),
    **_build_fields(
        as_day,
        calendar_date="Date",
        month_start="First day of month",
        order_month="Order month",
        count_date="Counted on",
    ),
    **_build_fields(
        as_yes_no,
        is_active="Active",
        is_deleted="Deleted at the source",
        is_weekend="Weekend",
        was_sold="Sold in that order",
    ),
}
