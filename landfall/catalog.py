"""The retail migration: three extracts, their conformed tables and 20 rules.

This module is configuration only.  Entities are listed in load order
(customers, products, orders); rules are listed in the order they are
evaluated and numbered, which is also their order in the exception log.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from landfall.functions import CURRENCIES, SEGMENTS, STATUSES, parse_date_text, round_half_even
from landfall.functions.codes import country_of, flag_of, segment_of, status_of
from landfall.functions.numbers import finite, read_decimal, truncate_to_long
from landfall.functions.text import WHITESPACE_CLASS
from landfall.specs import Entity, Field, ForeignKey, KeyRule, Rule

S, D, DT, L, I = StringType(), DoubleType(), DateType(), LongType(), IntegerType()

# A well-formed e-mail: non-blank, non-@ runs around one @ with a dot in the
# domain part; "blank" is the same Unicode whitespace set that trimming uses.
EMAIL_PATTERN = (
    f"^[^@{WHITESPACE_CLASS}]+@[^@{WHITESPACE_CLASS}]+"
    f"\\.[^@{WHITESPACE_CLASS}]+$"
)

# Quantities above this are flagged as a probable typing slip.
QUANTITY_OUTLIER = 10000


def _not_in(c: Column, allowed: tuple[str, ...]) -> Column:
    """True when NULL or outside the set: NULL breaks a code-set rule."""
    return ~F.coalesce(c.isin(*allowed), F.lit(False))


def _null_or(c: Column, pred: Column) -> Column:
    return F.coalesce(pred, F.lit(True)) | c.isNull()


def _strict(pred: Column) -> Column:
    """NULL passes."""
    return F.coalesce(pred, F.lit(False))


def _gross(_: Column | None) -> Column:
    raw = F.coalesce(F.col("quantity"), F.lit(0)).cast("double") * F.coalesce(
        F.col("unit_price"), F.lit(0.0)
    )
    return round_half_even(raw)


def _net(_: Column | None) -> Column:
    raw = F.coalesce(F.col("quantity"), F.lit(0)).cast("double") * F.coalesce(
        F.col("unit_price"), F.lit(0.0)
    )
    return round_half_even(raw * (F.lit(1.0) - F.col("discount_pct") / F.lit(100.0)))


def _as_is(v: Column | None) -> Column:
    """Trimmed text, unchanged."""
    return v


def _discount(d: Column) -> Column:
    """A missing or unparseable discount is 0 percent."""
    return F.coalesce(finite(d), F.lit(0.0))


CUSTOMERS = Entity(
    name="customers",
    raw_table="raw_customers",
    target_table="dim_customers",
    staging_table="stg_customers",
    key="customer_id",
    surrogate_key="customer_key",
    required=("customer_id",),
    source_columns=(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "country",
        "signup_date",
        "segment",
        "credit_limit",
    ),
    fields=(
        Field("customer_id", S, _as_is),
        Field("first_name", S, _as_is),
        Field("last_name", S, _as_is),
        Field("email", S, F.lower),
        Field("phone", S, _as_is),
        Field("country", S, country_of),
        Field("signup_date", DT, parse_date_text),
        Field("segment", S, segment_of),
        Field("credit_limit", D, read_decimal, finish=finite),
    ),
    key_rule=KeyRule("C-PK-01", "ERROR", "customer_id", "Missing primary key; record skipped"),
    rules=(
        Rule(
            "C-EMAIL-01", "ERROR", "email", "Missing or malformed email",
            lambda s: _not_email(F.col("email")), "email",
        ),
        Rule(
            "C-SEG-01", "WARN", "segment", "Segment not in code-set",
            lambda s: _not_in(F.col("segment"), SEGMENTS), "segment",
        ),
        Rule(
            "C-CREDIT-01", "WARN", "credit_limit", "Credit limit not numeric / missing",
            lambda s: F.col("credit_limit").isNull(), "credit_limit",
        ),
        Rule(
            "C-CREDIT-02", "ERROR", "credit_limit", "Negative credit limit",
            lambda s: _strict(F.col("credit_limit") < 0), "credit_limit",
        ),
        Rule(
            "C-DATE-01", "WARN", "signup_date", "Missing or unparseable signup date",
            lambda s: F.col("signup_date").isNull(), "signup_date",
        ),
        Rule(
            "C-DATE-02", "ERROR", "signup_date", "Signup date is in the future",
            lambda s: _strict(F.col("signup_date") > s.as_of), "signup_date",
        ),
    ),
    ordinal=0,
)


def _not_email(c: Column) -> Column:
    return ~F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


PRODUCTS = Entity(
    name="products",
    raw_table="raw_products",
    target_table="dim_products",
    staging_table="stg_products",
    key="product_id",
    surrogate_key="product_key",
    required=("product_id",),
    source_columns=(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "currency",
        "active",
        "launch_date",
    ),
    fields=(
        Field("product_id", S, _as_is),
        Field("product_name", S, _as_is),
        Field("category", S, _as_is),
        Field("unit_price", D, read_decimal, finish=finite),
        Field("currency", S, F.upper),
        Field("active", I, flag_of),
        Field("launch_date", DT, parse_date_text),
    ),
    key_rule=KeyRule("P-PK-01", "ERROR", "product_id", "Missing primary key; record skipped"),
    rules=(
        Rule(
            "P-PRICE-01", "WARN", "unit_price", "Missing unit price",
            lambda s: F.col("unit_price").isNull(), "unit_price",
        ),
        Rule(
            "P-PRICE-02", "ERROR", "unit_price", "Negative unit price",
            lambda s: _strict(F.col("unit_price") < 0), "unit_price",
        ),
        Rule(
            "P-CCY-01", "ERROR", "currency", "Currency not in allowed ISO 4217 set",
            lambda s: _not_in(F.col("currency"), CURRENCIES), "currency",
        ),
    ),
    ordinal=1,
)

ORDERS = Entity(
    name="orders",
    raw_table="raw_orders",
    target_table="fact_orders",
    staging_table="stg_orders",
    key="order_id",
    surrogate_key="order_key",
    required=("order_id", "customer_id", "product_id"),
    source_columns=(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        "discount_pct",
        "status",
    ),
    fields=(
        Field("order_id", S, _as_is),
        Field("customer_id", S, _as_is),
        Field("product_id", S, _as_is),
        Field("order_date", DT, parse_date_text),
        Field("quantity", L, read_decimal, finish=truncate_to_long),
        Field("unit_price", D, read_decimal, finish=finite),
        Field("discount_pct", D, read_decimal, finish=_discount),
        Field("gross_amount", D, _gross, derived=True),
        Field("net_amount", D, _net, derived=True),
        Field("status", S, status_of),
    ),
    key_rule=KeyRule(
        "O-PK-01", "ERROR", "order_id/customer_id/product_id",
        "Missing key field(s); record skipped",
    ),
    rules=(
        Rule(
            "O-FK-01", "ERROR", "customer_id", "Customer not found in dim_customers (orphan)",
            lambda s: ~s.known("customer_id"), "customer_id",
        ),
        Rule(
            "O-FK-02", "ERROR", "product_id", "Product not found in dim_products (orphan)",
            lambda s: ~s.known("product_id"), "product_id",
        ),
        Rule(
            "O-QTY-01", "ERROR", "quantity", "Quantity must be a positive integer",
            lambda s: _null_or(F.col("quantity"), F.col("quantity") <= 0), "quantity",
        ),
        Rule(
            "O-QTY-02", "WARN", "quantity",
            "Quantity exceeds sane threshold (possible fat-finger)",
            lambda s: _strict(F.col("quantity") > QUANTITY_OUTLIER), "quantity",
        ),
        Rule(
            "O-PRICE-01", "ERROR", "unit_price", "Unit price must be positive",
            lambda s: _null_or(F.col("unit_price"), F.col("unit_price") <= 0), "unit_price",
        ),
        Rule(
            "O-DISC-01", "ERROR", "discount_pct", "Discount percent out of 0-100 range",
            lambda s: _strict(~F.col("discount_pct").between(0, 100)), "discount_pct",
        ),
        Rule(
            "O-STATUS-01", "ERROR", "status", "Status not in allowed code-set",
            lambda s: _not_in(F.col("status"), STATUSES), "status",
        ),
        Rule(
            "O-DATE-01", "WARN", "order_date", "Missing or unparseable order date",
            lambda s: F.col("order_date").isNull(), "order_date",
        ),
    ),
    foreign_keys=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
    ordinal=2,
)

ENTITIES: tuple[Entity, ...] = (CUSTOMERS, PRODUCTS, ORDERS)
BY_NAME = {e.name: e for e in ENTITIES}


def entity(name: str) -> Entity:
    return BY_NAME[name]


def all_rules() -> list[tuple[Entity, Rule]]:
    """Every conformed-row rule in log order."""
    return [(e, r) for e in ENTITIES for r in e.rules]


def rule_order() -> list[str]:
    """All twenty rule ids: the three key rules, then the row rules in order."""
    return [e.key_rule.rule_id for e in ENTITIES] + [r.rule_id for _, r in all_rules()]
