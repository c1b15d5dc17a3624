"""A hand-made neighbourhood: five businesses, six check-in rows, four permits.

Names, addresses and ids are made up for the tests.  Expected results were
worked out by hand from the documented semantics.
"""

from __future__ import annotations

import datetime as dt

from hoodlens import schemas

BUSINESS_ROWS = [
    ("b1", "Taco Hut", "1 Main St", "Las Vegas", "NV", "89101", 36.0, -115.0, 4.0, 10, "Restaurants, Bars"),
    ("b2", "TACO HUT", "2 Oak Ave", "LAS VEGAS", "nv", "89101", 36.0, -115.0, 3.0, 30, "Restaurants"),
    ("b3", "Clip Joint", "3 Elm Rd", "Las Vegas", "NV", "89101", 36.5, -115.5, 5.0, 5, None),
    ("b4", "Noodle Bar", "4 Pine St", "Henderson", "NV", "89002", 36.0, -114.5, 2.5, 8, "Nail Salons, Bars, BARS"),
    ("b5", "Taco Hut", "5 King St", "Toronto", "ON", "M5V 1A1", 43.5, -79.5, 4.5, 2, "Bars"),
]

CHECKIN_ROWS = [
    ("b1", "2019-01-01 03:00:00, 2019-01-01 00:00:00,2019-01-01 01:00:00"),
    ("b2", "2019-01-01 00:00:00, 2019-01-01 06:00:00"),
    ("b3", "2019-01-01 00:00:00, 2019-01-01 10:00:00"),
    ("b4", "2019-01-01 00:00:00, not-a-date"),
    ("b5", "2019-01-01 00:00:00, 2019-01-01 00:00:00"),
    ("b9", "2019-01-01 00:00:00, 2019-01-02 00:00:00"),
]

DAY = dt.date(2019, 6, 30)

PERMIT_ROWS = [
    # permit_number, restaurant_name, address, zip_code, current_grade, current_demerits
    ("PR0000001", "taco hut", "1 Main St", "89101", "A", "3"),
    ("PR0000002", "Taco Hut", "2 OAK AVE", "89101", "B", "15"),
    ("PR0000003", "Clip Joint", "3 Elm Rd", "89101", None, None),
    ("PR0000004", "Noodle Bar", "4 Pine St", "89002-1234", "A", "0"),
]


def business(spark):
    return spark.createDataFrame(BUSINESS_ROWS, schemas.BUSINESS)


def checkin(spark):
    return spark.createDataFrame(CHECKIN_ROWS, schemas.CHECKIN)


def inspection(spark, day: dt.date = DAY):
    rows = []
    for permit, name, address, zip_code, grade, demerits in PERMIT_ROWS:
        values = dict.fromkeys(schemas.INSPECTION_COLUMNS)
        values.update(permit_number=permit, restaurant_name=name, address=address,
                      zip_code=zip_code, current_grade=grade, current_demerits=demerits)
        rows.append(tuple(values[c] for c in schemas.INSPECTION_COLUMNS) + (day,))
    return spark.createDataFrame(rows, schemas.INSPECTION)
