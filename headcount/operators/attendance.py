"""Expected attendance per event. Raw message counts include declined and changed RSVPs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.operators.records import filter_not_null

FIELDS = ["event_id", "mtime", "member_id", "response", "guests"]


def compute_expected_attendance(rsvps: DataFrame) -> DataFrame:
    """Count members by their latest yes/no RSVP, and attending members' guests, per raw event ID.

    Guest counts that are negative or overflow a 32-bit integer are treated as zero.
    """
    guests = F.when(F.col("guests").between(0, 2**31 - 1), F.col("guests")).otherwise(0)
    party_size = F.when(F.col("response") == "yes", guests + 1).otherwise(0)
    return (
        filter_not_null(rsvps, "event_id", "mtime", "member_id")
        .filter(F.col("response").isin("yes", "no"))
        .groupBy("event_id", "member_id")
        .agg(F.max_by(party_size, F.struct("mtime", "arrival")).alias("party"))
        .groupBy("event_id")
        .agg(
            F.count_if(F.col("party") > 0).alias("yes_members"),
            F.count_if(F.col("party") == 0).alias("no_members"),
            F.sum(F.greatest(F.col("party") - 1, F.lit(0))).alias("guests"),
            F.sum("party").alias("attendance"),
        )
    )
