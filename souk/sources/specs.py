"""Declared shape and rules of the operational tables.

The store these tables come from does not enforce its declared keys, limits or
references, so the rules are kept here as data and checked by
``souk.operators.quality``.  Column types are the types the tables hold; the
declared (narrower) widths are listed separately.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
TEXT = T.StringType()
TS = T.TimestampNTZType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


AUDIT = [("created_at", TS), ("updated_at", TS), ("created_by", LONG), ("updated_by", LONG)]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: list[tuple[str, T.DataType]]
    keys: list[tuple[str, ...]] = field(default_factory=list)
    required: list[str] = field(default_factory=list)
    text_bytes: dict[str, int] = field(default_factory=dict)
    number_width: dict[str, tuple[int, int]] = field(default_factory=dict)
    references: list[tuple[str, str, str]] = field(default_factory=list)
    row_key: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def key_columns(self) -> tuple[str, ...]:
        """Columns that identify a row in violation reports."""
        return self.row_key or (self.columns[0][0],)


AUDIT_REQUIRED = ["created_at", "updated_at"]

SPECS: dict[str, TableSpec] = {
    "category": TableSpec(
        "category",
        [("cat_id", LONG), ("name", TEXT)] + AUDIT,
        keys=[("cat_id",)],
        required=["cat_id", "name"] + AUDIT_REQUIRED,
        text_bytes={"name": 100},
    ),
    "prd_type": TableSpec(
        "prd_type",
        [("prd_type_id", LONG), ("cat_id", LONG), ("name", TEXT)] + AUDIT,
        keys=[("prd_type_id",), ("cat_id", "name")],
        required=["prd_type_id", "cat_id", "name"] + AUDIT_REQUIRED,
        text_bytes={"name": 100},
        references=[("cat_id", "category", "cat_id")],
    ),
    "pay_stat": TableSpec(
        "pay_stat",
        [("pay_stat_id", LONG), ("name", TEXT)] + AUDIT,
        keys=[("pay_stat_id",)],
        required=["pay_stat_id", "name"] + AUDIT_REQUIRED,
        text_bytes={"name": 50},
    ),
    "shp_stat": TableSpec(
        "shp_stat",
        [("shp_stat_id", LONG), ("name", TEXT)] + AUDIT,
        keys=[("shp_stat_id",)],
        required=["shp_stat_id", "name"] + AUDIT_REQUIRED,
        text_bytes={"name": 50},
    ),
    "app_user": TableSpec(
        "app_user",
        [
            ("usr_id", LONG),
            ("username", TEXT),
            ("password", TEXT),
            ("name", TEXT),
            ("email", TEXT),
            ("address1", TEXT),
            ("address2", TEXT),
            ("tel1", TEXT),
            ("tel2", TEXT),
            ("usr_type_id", LONG),
        ]
        + AUDIT,
        keys=[("usr_id",), ("username",)],
        required=["usr_id", "username", "password", "usr_type_id"] + AUDIT_REQUIRED,
        text_bytes={
            "username": 50,
            "password": 100,
            "name": 100,
            "email": 100,
            "address1": 200,
            "address2": 200,
            "tel1": 20,
            "tel2": 20,
        },
    ),
    "shop": TableSpec(
        "shop",
        [("shop_id", LONG), ("shop_name", TEXT), ("rating_avg", dec(5, 2)), ("usr_id", LONG)] + AUDIT,
        keys=[("shop_id",), ("usr_id",)],
        required=["shop_id", "shop_name", "usr_id"] + AUDIT_REQUIRED,
        text_bytes={"shop_name": 100},
        number_width={"rating_avg": (3, 2)},
        references=[("usr_id", "app_user", "usr_id")],
    ),
    "product": TableSpec(
        "product",
        [
            ("prd_id", LONG),
            ("name", TEXT),
            ("description", TEXT),
            ("price", dec(12, 2)),
            ("stock", LONG),
            ("discount", dec(7, 2)),
            ("cat_id", LONG),
            ("prd_type_id", LONG),
            ("shop_id", LONG),
        ]
        + AUDIT,
        keys=[("prd_id",)],
        required=["prd_id", "name", "cat_id", "prd_type_id", "shop_id"] + AUDIT_REQUIRED,
        text_bytes={"name": 100, "description": 255},
        number_width={"price": (10, 2), "discount": (5, 2)},
        references=[
            ("cat_id", "category", "cat_id"),
            ("prd_type_id", "prd_type", "prd_type_id"),
            ("shop_id", "shop", "shop_id"),
        ],
    ),
    "order_header": TableSpec(
        "order_header",
        [
            ("ord_id", LONG),
            ("order_date", TS),
            ("total_amount", dec(12, 2)),
            ("total_discount", dec(12, 2)),
            ("usr_id", LONG),
            ("pay_stat_id", LONG),
        ]
        + AUDIT,
        keys=[("ord_id",)],
        required=["ord_id", "usr_id", "pay_stat_id"] + AUDIT_REQUIRED,
        number_width={"total_amount": (10, 2), "total_discount": (10, 2)},
        references=[("usr_id", "app_user", "usr_id"), ("pay_stat_id", "pay_stat", "pay_stat_id")],
    ),
    "ord_dtl": TableSpec(
        "ord_dtl",
        [
            ("ord_id", LONG),
            ("seq", LONG),
            ("qty", dec(18, 4)),
            ("unit_price", dec(12, 2)),
            ("discount", dec(12, 2)),
            ("comment_text", TEXT),
            ("rating", dec(3, 1)),
            ("prd_id", LONG),
            ("shp_stat_id", LONG),
        ]
        + AUDIT,
        keys=[("ord_id", "seq")],
        required=["ord_id", "seq", "prd_id", "shp_stat_id"] + AUDIT_REQUIRED,
        text_bytes={"comment_text": 255},
        number_width={"unit_price": (10, 2), "discount": (5, 2), "rating": (2, 1)},
        references=[
            ("ord_id", "order_header", "ord_id"),
            ("prd_id", "product", "prd_id"),
            ("shp_stat_id", "shp_stat", "shp_stat_id"),
        ],
        row_key=("ord_id", "seq"),
    ),
    "campaign": TableSpec(
        "campaign",
        [
            ("cmp_id", LONG),
            ("name", TEXT),
            ("discount", dec(7, 2)),
            ("start_date", TS),
            ("end_date", TS),
            ("period_id", LONG),
        ]
        + AUDIT,
        keys=[("cmp_id",)],
        required=["cmp_id", "period_id"] + AUDIT_REQUIRED,
        text_bytes={"name": 100},
        number_width={"discount": (5, 2)},
    ),
    "cmp_prd": TableSpec(
        "cmp_prd",
        [("cmp_id", LONG), ("seq", LONG), ("prd_id", LONG)] + AUDIT,
        keys=[("cmp_id", "seq"), ("cmp_id", "prd_id")],
        required=["cmp_id", "seq", "prd_id"] + AUDIT_REQUIRED,
        references=[("cmp_id", "campaign", "cmp_id"), ("prd_id", "product", "prd_id")],
        row_key=("cmp_id", "seq"),
    ),
}

# Raw order requests as they reach the intake service, in arrival order.
ORDER_REQUEST = TableSpec(
    "order_request",
    [("request_id", LONG), ("received_at", TS), ("payload", TEXT)],
    keys=[("request_id",)],
)

# The shipping-status history of order lines, in no promised order.
SHIPPING_CHANGE = TableSpec(
    "shp_stat_change",
    [("ord_id", LONG), ("seq", LONG), ("shp_stat_id", LONG), ("changed_at", TS)],
)

LOOKUPS = ["category", "prd_type", "pay_stat", "shp_stat"]
OPERATIONAL = [
    "category",
    "prd_type",
    "pay_stat",
    "shp_stat",
    "app_user",
    "shop",
    "product",
    "order_header",
    "ord_dtl",
    "campaign",
    "cmp_prd",
]
# The tables that change between refreshes and are snapshotted by each run.
CHANGING = ["shop", "product", "order_header", "ord_dtl", "campaign", "cmp_prd"]

# Campaign promotion periods.  The store has no table for them; these are the
# two periods every campaign refers to (id, name, first day, last day).
PERIODS = [
    (1, "Summer Harvest Season", "2026-03-01", "2026-05-31"),
    (2, "Rainy Season Promotion", "2026-06-01", "2026-10-31"),
]

# User types (id, name); the store has no table for them either.
USER_TYPES = [(1, "Admin"), (2, "Customer"), (3, "Seller")]

# What intake records per request, and the hourly request counts it keeps.
INTAKE_OUTCOME = TableSpec(
    "intake_outcome",
    [
        ("request_id", LONG),
        ("outcome", TEXT),
        ("status", T.IntegerType()),
        ("ord_id", LONG),
        ("total_amount", dec(20, 2)),
        ("total_discount", dec(20, 2)),
        ("error_line", T.IntegerType()),
        ("received_at", TS),
    ],
    keys=[("request_id",)],
)
INTAKE_REJECTED = TableSpec(
    "intake_rejected",
    [
        ("request_id", LONG),
        ("received_at", TS),
        ("outcome", TEXT),
        ("status", T.IntegerType()),
        ("rule", TEXT),
        ("error_line", T.IntegerType()),
        ("ord_id", LONG),
        ("payload", TEXT),
    ],
    keys=[("request_id",)],
)
INTAKE_HOURLY = TableSpec(
    "intake_hourly",
    [
        ("hour_start", TS),
        ("requests", LONG),
        ("accepted", LONG),
        ("invalid", LONG),
        ("duplicate", LONG),
        ("constraint_failed", LONG),
    ],
)
INTAKE_SPECS = {**SPECS, "intake_outcome": INTAKE_OUTCOME, "intake_hourly": INTAKE_HOURLY, "intake_rejected": INTAKE_REJECTED}
