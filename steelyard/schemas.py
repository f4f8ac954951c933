"""Declared schemas of the twelve book tables.

Quantities are metric tonnes in decimal(14,3), money is rupees in
decimal(14,2); ids are bigint; business dates are dates and ``created_at`` is
a UTC timestamp.  Readers always apply these schemas instead of inferring them.
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(14, 3)
MONEY = T.DecimalType(14, 2)
QTY_SUM = T.DecimalType(24, 3)
MONEY_SUM = T.DecimalType(24, 2)
VALUE = T.DecimalType(38, 5)

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "factory_master": _schema(
        ("factory_id", _L), ("name", _S), ("contact_person", _S), ("phone", _S),
        ("address", _S), ("gst_number", _S), ("created_at", _TS)),
    "bar_products": _schema(
        ("product_id", _L), ("size_mm", _I), ("unit", _S), ("created_at", _TS)),
    "sales_staff": _schema(
        ("sales_person_id", _L), ("name", _S), ("phone", _S), ("area", _S), ("created_at", _TS)),
    "app_users": _schema(
        ("user_id", _L), ("name", _S), ("email", _S), ("role", _S),
        ("linked_sales_person_id", _L), ("is_active", _B), ("created_at", _TS)),
    "dealer_master": _schema(
        ("dealer_id", _L), ("name", _S), ("contact_person", _S), ("phone", _S),
        ("address", _S), ("area", _S), ("sales_person_id", _L), ("created_at", _TS)),
    "purchase_bookings": _schema(
        ("booking_id", _L), ("factory_id", _L), ("booking_date", _D), ("brand", _S),
        ("created_by", _L), ("created_at", _TS)),
    "booking_lots": _schema(
        ("booking_item_id", _L), ("booking_id", _L), ("factory_id", _L), ("product_id", _L),
        ("booked_qty", QTY), ("purchase_rate", MONEY), ("status", _S),
        ("dispatched_date", _D), ("received_date", _D), ("created_at", _TS)),
    "supplier_payouts": _schema(
        ("payment_id", _L), ("factory_id", _L), ("booking_id", _L), ("amount", MONEY),
        ("payment_date", _D), ("payment_mode", _S), ("reference_number", _S),
        ("created_by", _L), ("created_at", _TS)),
    "sale_orders": _schema(
        ("sale_id", _L), ("dealer_id", _L), ("sales_person_id", _L), ("sale_date", _D),
        ("sale_invoice_no", _S), ("payment_type", _S), ("credit_days", _I), ("status", _S),
        ("created_by", _L), ("created_at", _TS)),
    "sale_order_lines": _schema(
        ("sale_item_id", _L), ("sale_id", _L), ("factory_id", _L), ("product_id", _L),
        ("size_mm", _I), ("sale_qty", QTY), ("sale_rate", MONEY), ("purchase_rate", MONEY),
        ("purchase_invoice_no", _S)),
    "truck_dispatches": _schema(
        ("dispatch_id", _L), ("sale_id", _L), ("truck_number", _S), ("driver_name", _S),
        ("driver_phone", _S), ("dispatch_date", _D), ("delivery_location", _S),
        ("delivery_status", _S), ("delivered_date", _D), ("created_at", _TS)),
    "dealer_receipts": _schema(
        ("payment_id", _L), ("dealer_id", _L), ("sale_id", _L), ("amount", MONEY),
        ("payment_date", _D), ("payment_mode", _S), ("reference_number", _S),
        ("created_by", _L), ("created_at", _TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Enumerated values of the book's status-like columns.
USER_ROLES = ("Admin", "Accounts", "Sales", "Warehouse", "Viewer")
LOT_STATUSES = ("Booked", "Under-Loading", "Available", "Closed")
PAYMENT_TYPES = ("Direct", "Credit")
SALE_STATUSES = ("Pending", "Dispatched", "Delivered", "Cancelled")
PAYMENT_STATUSES = ("Pending", "Partially Paid", "Paid")
PAYMENT_MODES = ("Cash", "Bank Transfer", "Cheque", "UPI")
DELIVERY_STATUSES = ("In-Transit", "Delivered")

# The bar sizes (mm) the catalogue sells; other sizes are legacy labels.
CATALOGUE_SIZES = (8, 10, 12, 16, 20, 25, 32)
DEFAULT_SIZE_MM = 12

# Columns every stored row fills, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "factory_master": ("factory_id", "name", "created_at"),
    "bar_products": ("product_id", "size_mm", "unit", "created_at"),
    "sales_staff": ("sales_person_id", "name", "created_at"),
    "app_users": ("user_id", "name", "email", "role", "is_active", "created_at"),
    "dealer_master": ("dealer_id", "name", "created_at"),
    "purchase_bookings": ("booking_id", "factory_id", "booking_date", "created_at"),
    "booking_lots": ("booking_item_id", "booking_id", "factory_id", "product_id", "booked_qty",
                     "purchase_rate", "status", "created_at"),
    "supplier_payouts": ("payment_id", "factory_id", "amount", "payment_date", "payment_mode", "created_at"),
    "sale_orders": ("sale_id", "dealer_id", "sale_date", "payment_type", "status", "created_at"),
    "sale_order_lines": ("sale_item_id", "sale_id", "factory_id", "product_id", "sale_qty"),
    "truck_dispatches": ("dispatch_id", "sale_id", "dispatch_date", "delivery_status", "created_at"),
    "dealer_receipts": ("payment_id", "dealer_id", "sale_id", "amount", "payment_date", "payment_mode",
                        "created_at"),
}

# Text length limits in characters: (table, column, limit).
LENGTH_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("factory_master", "name", 120), ("sales_staff", "name", 120), ("app_users", "name", 120),
    ("dealer_master", "name", 160),
    ("factory_master", "phone", 30), ("sales_staff", "phone", 30), ("dealer_master", "phone", 30),
    ("truck_dispatches", "driver_phone", 30), ("truck_dispatches", "truck_number", 30),
    ("factory_master", "gst_number", 20),
    ("sale_orders", "sale_invoice_no", 60), ("sale_order_lines", "purchase_invoice_no", 60),
    ("supplier_payouts", "reference_number", 80), ("dealer_receipts", "reference_number", 80),
    ("app_users", "email", 160), ("bar_products", "unit", 10),
    ("factory_master", "contact_person", 120), ("dealer_master", "contact_person", 120),
    ("truck_dispatches", "driver_name", 120), ("sales_staff", "area", 120), ("dealer_master", "area", 120),
    ("purchase_bookings", "brand", 120),
)

# Enumerated columns: (table, column, allowed values).
ENUM_COLUMNS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("app_users", "role", USER_ROLES),
    ("booking_lots", "status", LOT_STATUSES),
    ("sale_orders", "status", SALE_STATUSES),
    ("sale_orders", "payment_type", PAYMENT_TYPES),
    ("supplier_payouts", "payment_mode", PAYMENT_MODES),
    ("dealer_receipts", "payment_mode", PAYMENT_MODES),
    ("truck_dispatches", "delivery_status", DELIVERY_STATUSES),
)

# Quantities and amounts that must be above zero: (table, column).
POSITIVE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("booking_lots", "booked_qty"), ("sale_order_lines", "sale_qty"),
    ("supplier_payouts", "amount"), ("dealer_receipts", "amount"),
)

# Values unique across a table besides its key: (table, column).
UNIQUE_VALUES: tuple[tuple[str, str], ...] = (
    ("factory_master", "name"), ("bar_products", "size_mm"), ("app_users", "email"),
)

# Foreign keys: (table, column, referenced table).  The referenced column is that table's key.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("app_users", "linked_sales_person_id", "sales_staff"),
    ("dealer_master", "sales_person_id", "sales_staff"),
    ("purchase_bookings", "factory_id", "factory_master"),
    ("purchase_bookings", "created_by", "app_users"),
    ("booking_lots", "booking_id", "purchase_bookings"),
    ("booking_lots", "factory_id", "factory_master"),
    ("booking_lots", "product_id", "bar_products"),
    ("supplier_payouts", "factory_id", "factory_master"),
    ("supplier_payouts", "booking_id", "purchase_bookings"),
    ("supplier_payouts", "created_by", "app_users"),
    ("sale_orders", "dealer_id", "dealer_master"),
    ("sale_orders", "sales_person_id", "sales_staff"),
    ("sale_orders", "created_by", "app_users"),
    ("sale_order_lines", "sale_id", "sale_orders"),
    ("sale_order_lines", "factory_id", "factory_master"),
    ("sale_order_lines", "product_id", "bar_products"),
    ("truck_dispatches", "sale_id", "sale_orders"),
    ("dealer_receipts", "dealer_id", "dealer_master"),
    ("dealer_receipts", "sale_id", "sale_orders"),
    ("dealer_receipts", "created_by", "app_users"),
)


def key_of(table: str) -> str:
    return SCHEMAS[table].fields[0].name
