"""Accounts, their purchases and the lines of these: a migration by configuration alone.

The three tables are typed, have no record order, and lines have a key of two
columns.  Nothing but these specifications is needed to migrate them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from landfall.functions.numbers import finite, read_decimal
from landfall.specs import Entity, Field, ForeignKey, KeyRule, Rule


def _text(name: str) -> Field:
    return Field(name, StringType(), lambda v: v)


def _number(name: str) -> Field:
    return Field(name, DoubleType(), read_decimal, finish=finite)


def _missing_or(name: str, wrong: Column) -> Column:
    return F.col(name).isNull() | F.coalesce(wrong, F.lit(True))


ACCOUNTS = Entity(
    name="accounts", raw_table="customer", target_table="accounts", staging_table="stg_accounts",
    key="c_custkey", surrogate_key="account_key", required=("c_custkey",), ordered=False, ordinal=0,
    source_columns=("c_custkey", "c_acctbal"),
    fields=(_text("c_custkey"), _number("c_acctbal")),
    key_rule=KeyRule("ACC-PK-01", "ERROR", "c_custkey", "Missing account number; record skipped"),
    rules=(
        Rule("ACC-BAL-01", "WARN", "c_acctbal", "Balance missing or negative",
             lambda s: _missing_or("c_acctbal", F.col("c_acctbal") < 0), "c_acctbal"),
    ),
)

PURCHASES = Entity(
    name="purchases", raw_table="orders", target_table="purchases", staging_table="stg_purchases",
    key="o_orderkey", surrogate_key="purchase_key", required=("o_orderkey", "o_custkey"), ordered=False, ordinal=1,
    source_columns=("o_orderkey", "o_custkey", "o_totalprice"),
    fields=(_text("o_orderkey"), _text("o_custkey"), _number("o_totalprice")),
    key_rule=KeyRule("PUR-PK-01", "ERROR", "o_orderkey/o_custkey", "Missing key field(s); record skipped"),
    rules=(
        Rule("PUR-FK-01", "ERROR", "o_custkey", "Account not found",
             lambda s: ~s.known("o_custkey"), "o_custkey"),
        Rule("PUR-PRICE-01", "ERROR", "o_totalprice", "Total price missing or not positive",
             lambda s: _missing_or("o_totalprice", F.col("o_totalprice") <= 0), "o_totalprice"),
    ),
    foreign_keys=(ForeignKey("o_custkey", "accounts", "c_custkey"),),
)

LINES = Entity(
    name="lines", raw_table="lineitem", target_table="lines", staging_table="stg_lines",
    key="l_orderkey", key_columns=("l_orderkey", "l_linenumber"), surrogate_key="line_key",
    required=("l_orderkey", "l_linenumber"), ordered=False, ordinal=2,
    source_columns=("l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice"),
    fields=(_text("l_orderkey"), _text("l_linenumber"), _number("l_quantity"), _number("l_extendedprice")),
    key_rule=KeyRule("LIN-PK-01", "ERROR", "l_orderkey/l_linenumber", "Missing key field(s); record skipped"),
    rules=(
        Rule("LIN-FK-01", "ERROR", "l_orderkey", "Purchase not found",
             lambda s: ~s.known("l_orderkey"), "l_orderkey"),
    ),
    foreign_keys=(ForeignKey("l_orderkey", "purchases", "o_orderkey"),),
)

ACCOUNT_ENTITIES = (ACCOUNTS, PURCHASES, LINES)
