"""Declared schemas of the inputs and published outputs.

Inputs are read with these schemas instead of inferring them, so a column's type
cannot drift from one night to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BUSINESS = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("categories", S),
)

# Attributes compared between a listing and a newer feed line, in output order.
BUSINESS_ATTRIBUTES = [
    "name", "address", "city", "state", "postal_code", "latitude", "longitude",
    "stars", "review_count", "categories",
]

BUSINESS_FEED = _struct(("line_no", L), ("line", S))

# The typed table a feed line lands in: its line number and the declared listing fields.
BUSINESS_FEED_LANDED = _struct(
    ("line_no", L), ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D), ("review_count", L),
    ("categories", S),
)

CHECKIN = _struct(("business_id", S), ("date", S))

# The export's twenty columns, in file order, as the source database declares them.
INSPECTION_COLUMNS = [
    "permit_number", "facility_id", "PE", "restaurant_name", "location_name",
    "search_text", "address", "latitude", "longitude", "city_id", "city_name",
    "zip_code", "nciaa", "plan_review", "record_status", "current_grade",
    "current_demerits", "date_current", "previous_grade", "date_previous",
]

INSPECTION_RAW = _struct(*[(c, S) for c in INSPECTION_COLUMNS])
INSPECTION = _struct(*[(c, S) for c in INSPECTION_COLUMNS], ("ds", T.DateType()))

INSPECTION_ARCHIVE = _struct(
    ("archive_name", S), ("ds", T.DateType()), ("received_at", T.TimestampNTZType()),
    ("content", T.BinaryType()),
)

# Declared column types of the inspection table in the source database.
INSPECTION_INT_COLUMNS = ["PE", "city_id", "current_demerits"]
INSPECTION_DECIMAL_COLUMNS = ["latitude", "longitude"]
INSPECTION_DATETIME_COLUMNS = ["date_current", "date_previous"]
INSPECTION_NOT_NULL = ["permit_number", "facility_id", "PE", "search_text", "city_name"]
INSPECTION_MAX_LENGTH = [
    ("permit_number", 9), ("facility_id", 9), ("restaurant_name", 75),
    ("location_name", 50), ("search_text", 300), ("address", 35), ("city_name", 35),
    ("zip_code", 10), ("nciaa", 1), ("plan_review", 4), ("record_status", 2),
    ("current_grade", 2), ("previous_grade", 1),
]
DECIMAL_12_8 = T.DecimalType(12, 8)

BUSINESS_AGG = _struct(
    ("city", S), ("categories", S), ("state", S), ("postal_code", S),
    ("longitude", D), ("latitude", D), ("AverageReview", D), ("AverageStars", D),
    ("TotalReview", L), ("BusinessCount", L),
)

AVG_CHECKIN = _struct(("city", S), ("state", S), ("postal_code", S), ("avg_hour", D))

GRADE_REVIEW = _struct(
    ("city", S), ("state", S), ("name", S), ("postal_code", S), ("longitude", D),
    ("latitude", D), ("stars", D), ("review_count", L), ("address", S),
    ("current_grade", S), ("current_demerits", I),
)

TABLE_NAMES = ["business", "business_feed", "checkin", "inspection", "inspection_archive"]
