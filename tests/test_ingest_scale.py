import os

from pyspark.sql import functions as F

from presswear.operators import cleaning
from presswear.sources.tables import SCHEMAS


def test_only_repeated_bookings_are_aggregated(spark, monkeypatch):
    # bookings made up for the test: 2000 that come once, one that comes as 0.0 and -0.0, one without order and quantity twice
    once = spark.range(2000).select(F.concat(F.lit("RX-"), F.col("id") % 7).alias("resource"), F.col("id").alias("order_id"),
                                    F.lit(5.0).alias("qty_produced"), F.lit("a").alias("source_file"))
    twice = spark.createDataFrame([("RX-1", -1, 0.0, "b"), (" rx-1", -1, -0.0, "a"), ("RX-2", None, None, "d"), ("RX-2", None, None, "c")],
                                  "resource string, order_id long, qty_produced double, source_file string")
    rows = once.union(twice).withColumns({"prod_date": F.lit("2024-01-01"), "source_kind": F.lit("machine"), "row_in_file": F.lit(2)})
    raw = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in SCHEMAS["production"]])
    aggregated = []
    first_copies = cleaning._first_copies
    monkeypatch.setattr(cleaning, "_first_copies", lambda df: aggregated.append(df) or first_copies(df))
    bookings = cleaning.ingest_production(raw)
    assert bookings.count() == 2002
    kept = bookings.where("order_id < 0 OR order_id IS NULL").orderBy("equipment").collect()
    assert [(r["equipment"], r["source_file"]) for r in kept] == [("RX-1", "a"), ("RX-2", "c")]
    assert 4 <= aggregated[0].count() < 100
