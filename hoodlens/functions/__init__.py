"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions``, so they run inside the JVM
under whole-stage code generation; none needs a Python UDF.
"""

from hoodlens.functions.text import (
    WHITESPACE, label, lower_text, neighbourhood_keys, trim_spaces, trim_whitespace,
)
from hoodlens.functions.times import (
    VISIT_SEPARATOR, parse_local_time, split_visits, visit_summary_columns,
)
from hoodlens.functions.numbers import parse_decimal_12_8, parse_int, spells_int

__all__ = [
    "WHITESPACE", "label", "lower_text", "neighbourhood_keys", "trim_spaces",
    "trim_whitespace", "VISIT_SEPARATOR", "parse_local_time", "split_visits",
    "visit_summary_columns", "parse_decimal_12_8", "parse_int", "spells_int",
]
