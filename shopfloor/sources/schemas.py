"""Declared input schemas, one per source table, with snake_case names."""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LABOR = _schema(
    ("row_seq", LongType()), ("fiscal_period", StringType()), ("material", StringType()),
    ("material_text", StringType()), ("work_order", StringType()), ("operation", StringType()),
    ("work_center", StringType()), ("activity_key", StringType()), ("operation_text", StringType()),
    ("end_date", TimestampNTZType()), ("operation_qty", DoubleType()), ("hours_worked", DoubleType()),
    ("labor_rate", DoubleType()), ("labor_cost", DoubleType()), ("overhead_rate", DoubleType()),
    ("overhead_cost", DoubleType()),
)

ROUTING = _schema(
    ("material", StringType()), ("operation", LongType()), ("activity_key", StringType()),
    ("base_qty", DoubleType()), ("setup", DoubleType()), ("setup_unit", StringType()),
    ("labor_run", DoubleType()), ("run_unit", StringType()),
)

BURDEN_RATES = _schema(("activity_key", StringType()), ("work_center", StringType()), ("rate", DoubleType()))

OUTSIDE_ORDERS = _schema(
    ("po_number", StringType()), ("po_item", IntegerType()), ("fiscal_period", StringType()),
    ("material", StringType()), ("operation", StringType()), ("description", StringType()),
    ("vendor", StringType()), ("po_qty", DoubleType()), ("po_amount", DoubleType()),
    ("po_price", DoubleType()),
)

FISCAL_CALENDAR = _schema(("quarter", StringType()), ("year", IntegerType()), ("month", IntegerType()))

PURCHASE_HISTORY = _schema(
    ("row_seq", LongType()), ("period_key", StringType()), ("material", StringType()),
    ("price_text", StringType()),
)

VENDOR_HISTORY = _schema(
    ("row_seq", LongType()), ("period_key", StringType()), ("material", StringType()),
    ("vendor", StringType()),
)

WORK_ORDERS = _schema(
    ("work_order", StringType()), ("material", StringType()), ("order_qty", DoubleType()),
    ("planned_start", DateType()), ("due_date", DateType()),
)

PLANNED_WORK_CENTERS = _schema(("material", StringType()), ("operation", StringType()), ("work_center", StringType()))

PART_LIST = _schema(("material", StringType()))

COST_OVERRIDES = _schema(("material", StringType()), ("cost", DoubleType()))

# Table name -> declared schema.
SCHEMAS: dict[str, StructType] = {
    "labor_bookings": LABOR,
    "routing_steps": ROUTING,
    "work_orders": WORK_ORDERS,
    "planned_work_centers": PLANNED_WORK_CENTERS,
    "burden_rates": BURDEN_RATES,
    "outside_orders": OUTSIDE_ORDERS,
    "fiscal_calendar": FISCAL_CALENDAR,
    "purchase_history": PURCHASE_HISTORY,
    "vendor_history": VENDOR_HISTORY,
    "frame_parts": PART_LIST,
    "excluded_parts": PART_LIST,
    "cost_overrides": COST_OVERRIDES,
}
