"""Landing the raw JSON Lines listing feed into a typed table.

Each line is parsed once into Spark's semi-structured ``variant`` type.  Field
values are taken only when their JSON kind matches the declared type: string
fields take JSON strings, double fields any JSON number, and ``review_count`` a
number without a fractional part (``12.0`` gives 12).  A value of another kind
(``"stars": "4"``, a bare-number postal code) becomes NULL instead of being
coerced.  Lines that are not a JSON object with a string ``business_id`` go to
the quarantine with their line number.  Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoodlens.schemas import BUSINESS_FEED_LANDED

LANDED_COLUMNS = BUSINESS_FEED_LANDED.fieldNames()
STRING_FIELDS = [f.name for f in BUSINESS_FEED_LANDED if isinstance(f.dataType, T.StringType)]
DOUBLE_FIELDS = [f.name for f in BUSINESS_FEED_LANDED if isinstance(f.dataType, T.DoubleType)]
# Variant kinds (as reported by schema_of_variant) that are JSON numbers.
NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _string(v: Column, name: str) -> Column:
    value = _field(v, name)
    return F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _double(v: Column, name: str) -> Column:
    value = _field(v, name)
    return F.when(_kind(value).rlike(NUMBER_KIND), F.try_variant_get(value, "$", "double"))


def _whole_number(v: Column, name: str) -> Column:
    value = _field(v, name)
    # Decimals keep every digit as text, where a cast would round small fractions away.
    exact = F.try_variant_get(value, "$", "string").rlike(r"^-?[0-9]+(\.0*)?$")
    rounded = F.try_variant_get(value, "$", "double")
    whole = F.when(_kind(value).rlike("^(FLOAT|DOUBLE)$"), rounded == F.floor(rounded)).otherwise(exact)
    return F.when(_kind(value).rlike(NUMBER_KIND) & whole, F.try_variant_get(value, "$", "bigint"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed line with its parsed fields and an ``accepted`` flag."""
    # The JSON parser ignores what follows a complete value.  As the first element of an
    # array that ends with the line's hash, a line with anything after its value fails.
    mark = F.xxhash64("line")
    pair = F.try_parse_json(F.concat(F.lit("["), "line", F.lit(","), mark.cast("string"), F.lit("]")))
    alone = F.try_variant_get(pair, "$[1]", "bigint") == mark
    parsed = feed.select("line_no", "line", F.when(alone, F.try_variant_get(pair, "$[0]", "variant")).alias("v"))
    v = F.col("v")
    is_object = F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))
    business_id = _string(v, "business_id")
    fields = {name: _string(v, name) for name in STRING_FIELDS}
    fields.update({name: _double(v, name) for name in DOUBLE_FIELDS})
    fields["review_count"] = _whole_number(v, "review_count")
    return parsed.select(
        "line_no", "line",
        (is_object & business_id.isNotNull()).alias("accepted"),
        *[fields[f.name].cast(f.dataType).alias(f.name)
          for f in BUSINESS_FEED_LANDED if f.name != "line_no"])


def land_business_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into (accepted typed rows, quarantined lines)."""
    parsed = parse_feed(feed)
    accepted = parsed.where("accepted").select(*LANDED_COLUMNS)
    rejected = parsed.where(~F.col("accepted")).select("line_no", "line")
    return accepted, rejected
