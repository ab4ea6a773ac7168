"""As-of joins: which version of a record was valid when an event happened.

Events and versions of a record are put on one time line, so no event meets every version. A record's
time line is cut into months, each filled forward by itself, and only the last version of every
month is carried over to later ones. One record with very many events is therefore spread over as many tasks as it
has months, and events that share a record and a time are looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfold.functions.temporal import month_text


def with_valid_version(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Add to each event the version of its record that was valid at its time.

    Both inputs have ``record`` (a struct, whose NULL fields equal each other) and ``at``, which is never NULL; versions
    have a struct ``value``. Added are ``valid``, a struct of the version's ``at`` and ``value``, NULL before the
    record's first version, and ``known``, false for a record without any version. Of versions with the same
    time the greatest value holds. All events stay, repeated ones included.
    """
    nothing = F.lit(None).cast(versions.schema["value"].dataType)
    moments = events.select("record", "at", nothing.alias("value")).unionByName(versions.select("record", "at", "value"))
    moments = moments.groupBy("record", "at").agg(F.max("value").alias("value")).select(
        "record", "at", month_text(F.col("at")).alias("month"), F.when(F.col("value").isNotNull(), F.struct("at", "value")).alias("begun")
    )
    months = moments.groupBy("record", "month").agg(F.max("begun").alias("last"))
    record = Window.partitionBy("record")
    before = record.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(
        "record", "month", F.max("last").over(before).alias("carried"), F.max("last").over(record).isNotNull().alias("known")
    )
    same_month = F.max("begun").over(Window.partitionBy("record", "month").orderBy("at"))
    filled = moments.withColumn("newest", same_month).join(months, ["record", "month"])
    found = filled.select("record", "at", F.coalesce("newest", "carried").alias("valid"), "known")
    return events.join(found, ["record", "at"])
