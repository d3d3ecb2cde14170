"""A small hand-made staging set with every edge case of the warehouse rules.

All ids, names and amounts are made up for the tests.  An empty field is NULL (None) and ``''``
is the empty string.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.schemas import STAGING_TABLES, staging_schema
from starmart.sources.staging import Staging

N = None

GOLDEN = {
    "customers": [
        ("c2", "u1", "20000", "rio de janeiro", "RJ"),
        ("c1", "u1", "01310", "sao paulo", "SP"),
        ("c3", "u2", "30000", "belo horizonte", "MG"),
        ("c4", "", "40000", "salvador", "BA"),
    ],
    "order_headers": [
        ("o1", "c1", "delivered", "2016-10-04 09:00:00", N, N, "2016-10-10 12:00:00", "2016-10-20 00:00:00"),
        ("o2", "c2", "delivered", "2018-10-05 23:59:59", N, N, "2018-10-25 12:00:00", "2018-10-20 00:00:00"),
        ("o3", "c3", "delivered", "2017-01-01 00:00:00", N, N, N, N),
        ("o4", "c3", "delivered", "2018-01-15 12:00:00", N, N, N, N),
        ("o5", "c3", "canceled", "2018-01-16 08:00:00", N, N, N, N),
        ("o6", "c4", "delivered", "2018-02-01 10:00:00", N, N, N, N),
        ("o7", "c1", "delivered", N, N, N, N, N),
        ("o8", "c1", "unavailable", "2018-03-01 10:00:00", N, N, N, N),
    ],
    "order_items": [
        ("o1", "1", "p1", "s1", N, "100.00", "10.00"),
        ("o1", "2", "p2", "s2", N, "50.00", "5.00"),
        ("o2", "1", "p1", "s1", N, "120.00", "12.00"),
        ("o2", "2", "p3", "s3", N, "50.00", "0.00"),
        ("o2", "3", "p1", "s4", N, "29.995", "1.00"),
        ("o3", "1", "p2", "s5", N, "0.00", "7.50"),
        ("o4", "1", "p2", "s5", N, "80.00", "8.00"),
        ("o4", "2", "p9", "s1", N, "10.00", "1.00"),
        ("o4", "3", "p1", "s1", N, "", "1.00"),
        ("o5", "1", "p1", "s1", N, "999.00", "9.00"),
        ("o6", "1", "p1", "s1", N, "10.00", "1.00"),
        ("o7", "1", "p1", "s1", N, "10.00", "1.00"),
    ],
    "order_payments": [
        ("o1", "1", "voucher", "1", "50.00"),
        ("o1", "2", "voucher", "1", "50.00"),
        ("o1", "3", "credit_card", "3", "65.00"),
        ("o2", "1", "boleto", "1", "106.50"),
        ("o2", "2", "credit_card", "2", "106.50"),
        ("o3", "1", "debit_card", N, N),
        ("o5", "1", "", "1", "1008.00"),
    ],
    "order_reviews": [],
    "products": [
        ("p1", "beleza_saude", "40", "300", "2", "500", "20", "10", "15"),
        ("p2", "pc_gamer", "30", "200", "1", "", "30", "20", "25"),
        ("p3", "", N, N, N, N, N, N, N),
    ],
    "sellers": [
        ("s1", "01000", "sao paulo", "SP"),
        ("s2", "13000", "campinas", "SP"),
        ("s3", "11000", "santos", "SP"),
        ("s4", "18000", "sorocaba", "SP"),
        ("s5", "99999", "nowhere", N),
    ],
    "geolocation": [],
    "category_translation": [("beleza_saude", "health_beauty")],
}


def golden_staging(spark: SparkSession, **changes) -> Staging:
    """The golden staging set; ``changes`` replaces a table's rows."""
    rows = dict(GOLDEN)
    rows.update(changes)
    tables = {t: spark.createDataFrame(rows[t], staging_schema(t)) for t in STAGING_TABLES}
    return Staging(spark, tables)
