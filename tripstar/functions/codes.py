"""Column expressions that turn raw codes into labels.

All of them compile to CASE WHEN inside whole-stage codegen; none is a UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar import rules


def _sql_literal(value: object) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def label_sql(column: str, labels: Mapping[object, object], default: object = None) -> str:
    """SQL CASE text mapping ``column`` through ``labels``; others give ``default``."""
    ref = "`" + column.replace("`", "``") + "`"
    whens = " ".join(f"WHEN {ref} = {_sql_literal(k)} THEN {_sql_literal(v)}" for k, v in labels.items())
    other = f" ELSE {_sql_literal(default)}" if default is not None else ""
    return f"CASE {whens}{other} END"


def label_code(code: Column | str, labels: Mapping[object, object], default: object = None) -> Column:
    """Map ``code`` (a column or a column name) through ``labels``; unknown codes
    and NULL give ``default``."""
    if isinstance(code, str):
        return F.expr(label_sql(code, labels, default))
    expr = None
    for key, label in labels.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def vendor_label_sql(column: str, service: str) -> str:
    return label_sql(column, rules.SERVICES[service].vendor_labels, rules.OTHER)


def rate_code_label_sql(column: str) -> str:
    return label_sql(column, rules.RATE_CODE_LABELS, rules.OTHER)


def payment_type_label_sql(column: str) -> str:
    return label_sql(column, rules.PAYMENT_TYPE_LABELS, rules.OTHER)


def trip_type_label_sql(column: str) -> str:
    return f"CAST({label_sql(column, rules.TRIP_TYPE_LABELS)} AS STRING)"


def store_forward_flag_sql(column: str) -> str:
    return f"CAST({label_sql(column, rules.STORE_FORWARD_VALUES)} AS BOOLEAN)"


def vendor_label(code: Column | str, service: str) -> Column:
    """Vendor label under a service's code table; unknown codes read 'Other'."""
    return label_code(code, rules.SERVICES[service].vendor_labels, rules.OTHER)


def rate_code_label(code: Column | str) -> Column:
    return label_code(code, rules.RATE_CODE_LABELS, rules.OTHER)


def payment_type_label(code: Column | str) -> Column:
    return label_code(code, rules.PAYMENT_TYPE_LABELS, rules.OTHER)


def trip_type_label(code: Column | str) -> Column:
    """Green trip type label; other codes and NULL stay NULL."""
    return label_code(code, rules.TRIP_TYPE_LABELS).cast("string")


def store_forward_flag(flag: Column | str) -> Column:
    """Exactly 'Y' is true, exactly 'N' is false, anything else is NULL."""
    return label_code(flag, rules.STORE_FORWARD_VALUES).cast("boolean")
