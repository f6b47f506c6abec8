"""DuckDB SQL that restates the cleansing and conforming rules.

These texts are an independent statement of what the Spark jobs compute,
used by the tests to check them on the same tables (registered as views
under their table names).  They are written for clarity, not speed.
"""

from __future__ import annotations

from landfall.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")


def clean(x: str) -> str:
    return f"nullif(trim({x}, '{_WS}'), '')"


def num_of(v: str) -> str:
    """Already-trimmed text to a finite double."""
    return (
        f"(CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND NOT isinf(try_cast({v} AS DOUBLE)) THEN try_cast({v} AS DOUBLE) END)"
    )


def num(x: str) -> str:
    return num_of(clean(x))


def integer(x: str) -> str:
    return f"try_cast(trunc({num(x)}) AS BIGINT)"


def date_of(v: str) -> str:
    def part(rx: str, y: int, m: int, d: int) -> str:
        return (
            f"WHEN regexp_full_match({v}, '{rx}') THEN try(make_date("
            f"CAST(regexp_extract({v}, '{rx}', {y}) AS INTEGER), "
            f"CAST(regexp_extract({v}, '{rx}', {m}) AS INTEGER), "
            f"CAST(regexp_extract({v}, '{rx}', {d}) AS INTEGER)))"
        )

    body = " ".join(
        [
            part("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", 1, 2, 3),
            part("([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", 1, 2, 3),
            part("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 3, 1, 2),
            part("([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", 3, 2, 1),
        ]
    )
    d = f"(CASE {body} END)"
    return f"(CASE WHEN year({d}) >= 1 THEN {d} END)"


def date(x: str) -> str:
    return date_of(clean(x))


def round2(x: str) -> str:
    return f"(CAST(printf('%.2f', {x}) AS DOUBLE) + 0.0)"


def round1(x: str) -> str:
    return f"(CAST(printf('%.1f', {x}) AS DOUBLE) + 0.0)"


def country(x: str) -> str:
    v = clean(x)
    return (
        f"(CASE lower({v}) WHEN 'usa' THEN 'USA' WHEN 'us' THEN 'USA' "
        f"WHEN 'united states' THEN 'USA' WHEN 'uk' THEN 'UK' WHEN 'united kingdom' THEN 'UK' "
        f"WHEN 'spain' THEN 'Spain' WHEN 'china' THEN 'China' WHEN 'india' THEN 'India' "
        f"WHEN 'brazil' THEN 'Brazil' WHEN 'mexico' THEN 'Mexico' WHEN 'canada' THEN 'Canada' "
        f"ELSE {v} END)"
    )


def segment(x: str) -> str:
    v = clean(x)
    return (
        f"(CASE lower({v}) WHEN 'enterprise' THEN 'Enterprise' WHEN 'smb' THEN 'SMB' "
        f"WHEN 'consumer' THEN 'Consumer' ELSE {v} END)"
    )


def status(x: str) -> str:
    v = clean(x)
    return (
        f"(CASE WHEN lower({v}) IN ('completed','shipped','cancelled','pending','returned') "
        f"THEN upper({v}) END)"
    )


def flag(x: str) -> str:
    return f"(CASE WHEN lower({clean(x)}) IN ('y','yes','1','true') THEN 1 ELSE 0 END)"


def _gross_raw(q: str, p: str) -> str:
    return f"(CAST(coalesce({q}, 0) AS DOUBLE) * coalesce({p}, 0.0))"


def _keep_last_cte(name: str, table: str, key: str, ok: str) -> str:
    return f"""
{name}_rec AS (SELECT DISTINCT * FROM {table}),
{name}_ok AS (SELECT *, {clean(key)} AS _key FROM {name}_rec WHERE {ok}),
{name}_pos AS (
  SELECT *,
    row_number() OVER (PARTITION BY _key ORDER BY source_file DESC, record_no DESC) AS _rn,
    row_number() OVER (PARTITION BY _key ORDER BY source_file, record_no) AS _rf
  FROM {name}_ok),
{name}_first AS (SELECT _key, source_file AS _ff, record_no AS _fr FROM {name}_pos WHERE _rf = 1),
{name}_win AS (
  SELECT l.*, f._ff, f._fr, row_number() OVER (ORDER BY f._ff, f._fr) AS _sk
  FROM {name}_pos l JOIN {name}_first f USING (_key) WHERE l._rn = 1)"""


def customers_cte(n: str = "c", source: str = "raw_customers", out: str = "dim_customers") -> str:
    return _keep_last_cte(n, source, "customer_id", f"{clean('customer_id')} IS NOT NULL") + f""",
{out} AS (
  SELECT _sk AS customer_key, _key AS customer_id, {clean('first_name')} AS first_name,
    {clean('last_name')} AS last_name, lower({clean('email')}) AS email,
    {clean('phone')} AS phone, {country('country')} AS country,
    {date('signup_date')} AS signup_date, {segment('segment')} AS segment,
    {num('credit_limit')} AS credit_limit, source_file AS _win_file, record_no AS _win_row
  FROM {n}_win)"""


def products_cte(n: str = "p", source: str = "raw_products", out: str = "dim_products") -> str:
    return _keep_last_cte(n, source, "product_id", f"{clean('product_id')} IS NOT NULL") + f""",
{out} AS (
  SELECT _sk AS product_key, _key AS product_id, {clean('product_name')} AS product_name,
    {clean('category')} AS category, {num('unit_price')} AS unit_price,
    upper({clean('currency')}) AS currency, {flag('active')} AS active,
    {date('launch_date')} AS launch_date, source_file AS _win_file, record_no AS _win_row
  FROM {n}_win)"""


_ORDER_KEYS_OK = (
    f"{clean('order_id')} IS NOT NULL AND {clean('customer_id')} IS NOT NULL "
    f"AND {clean('product_id')} IS NOT NULL"
)


def orders_cte(n: str = "o", source: str = "raw_orders", out: str = "fact_orders") -> str:
    return _keep_last_cte(n, source, "order_id", _ORDER_KEYS_OK) + f""",
{n}_typed AS (
  SELECT _sk AS order_key, _key AS order_id, {clean('customer_id')} AS customer_id,
    {clean('product_id')} AS product_id, {date('order_date')} AS order_date,
    {integer('quantity')} AS quantity, {num('unit_price')} AS unit_price,
    coalesce({num('discount_pct')}, 0.0) AS discount_pct, {status('status')} AS status,
    source_file AS _win_file, record_no AS _win_row
  FROM {n}_win),
{out} AS (
  SELECT order_key, order_id, customer_id, product_id, order_date, quantity, unit_price,
    discount_pct, {round2(_gross_raw('quantity', 'unit_price'))} AS gross_amount,
    {round2(_gross_raw('quantity', 'unit_price') + ' * (1.0 - discount_pct / 100.0)')}
      AS net_amount,
    status, _win_file, _win_row
  FROM {n}_typed)"""


CUSTOMERS_CTE = customers_cte()
PRODUCTS_CTE = products_cte()
ORDERS_CTE = orders_cte()

ALL_CTES = "WITH " + ",".join([CUSTOMERS_CTE, PRODUCTS_CTE, ORDERS_CTE])


def with_ctes(select: str) -> str:
    """A full query: the conformed-table CTEs followed by ``select``."""
    return f"{ALL_CTES}\n{select}"


def with_more_ctes(ctes: str, select: str) -> str:
    """Like :func:`with_ctes`, with further ``name AS (...)`` CTEs before ``select``."""
    return f"{ALL_CTES},\n{ctes}\n{select}"
