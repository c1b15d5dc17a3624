"""Reports can also be written in Spark SQL over registered views; the SQL form of
the per-location category aggregate equals the DataFrame operator."""

from __future__ import annotations

import os

from hoodlens.operators.categories import business_agg
from hoodlens.operators.coverage import PERMITS_AND_LISTINGS_BY_ZIP
from hoodlens.sources import raw, tables
from tests import fixtures
from tests.compare import diff_rows
from tests.conftest import data_root

CATEGORY_AGGREGATE_SQL = """
WITH pairs AS (
    SELECT lower(city) AS city, lower(token) AS categories, lower(state) AS state, postal_code,
           longitude, latitude, business_id, review_count, stars
    FROM business LATERAL VIEW explode(split(categories, ',')) t AS token
)
SELECT city, categories, state, postal_code, longitude, latitude,
       avg(review_count) AS AverageReview, avg(stars) AS AverageStars,
       sum(review_count) AS TotalReview, count(DISTINCT business_id) AS BusinessCount
FROM pairs
GROUP BY 1, 2, 3, 4, 5, 6
"""


def test_permits_and_listings_by_zip(spark):
    raw.register_views(spark, {"business": fixtures.business(spark), "inspection": fixtures.inspection(spark)})
    got = spark.sql(PERMITS_AND_LISTINGS_BY_ZIP).collect()
    # The ZIP+4 permit belongs to 89002; the Canadian listing has no ZIP.
    assert sorted(map(tuple, got)) == [("89002", 1, 1), ("89101", 3, 3)]


def test_sql_over_views_equals_operator(spark):
    business = tables.read_business(spark, os.path.join(data_root(), "odd"
                                                         if os.path.isdir(os.path.join(data_root(), "odd"))
                                                         else "sf0.001"))
    raw.register_views(spark, {"business": business})
    via_sql = spark.sql(CATEGORY_AGGREGATE_SQL)
    via_operator = business_agg(business)
    assert via_sql.columns == via_operator.columns
    assert not diff_rows(via_sql.collect(), via_operator.collect())
