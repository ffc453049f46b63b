"""The history of user profiles, kept from records that can arrive long after they were saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.prefix import prefix_aggregate
from eventlens.sources.tables import stream_table
from eventlens.streaming.revisions import revised_by_key
from eventlens.streaming.runner import StreamRun

HISTORY_SCHEMA = "name string, valid_from timestamp, valid_to timestamp, favorite_number int, favorite_color string"


def profile_versions(updates: DataFrame) -> DataFrame:
    """Every version of each profile with the time it was valid (``valid_to`` is null for
    the present one).

    Of records saved at the same instant the last to arrive counts, and neighbouring records
    with the same fields are one version. The records before and after each one are found in
    ranges of time, so a user with many records is spread over several tasks.
    """
    fields = F.struct("favorite_number", "favorite_color")
    records = updates.groupBy("name", F.unix_micros("updated_at").alias("at")).agg(F.max_by(fields, "update_id").alias("profile"))
    known = prefix_aggregate(records, ["name"], ["at"], {"before": ("max", F.struct("at", "profile"))}, inclusive=False)
    changed = F.col("before").isNull() | ~F.col("before.profile").eqNullSafe(F.col("profile"))
    starts = known.where(changed).select("name", "at", (-F.col("at")).alias("back"), "profile")
    versions = prefix_aggregate(starts, ["name"], ["back"], {"next": ("min", "at")}, inclusive=False)
    return versions.select("name", F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros("next").alias("valid_to"), "profile.*")


def profile_history(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """A table of all profile versions, kept current from the stream of saved profiles.

    Run again with the same ``run`` to add what arrived since. A record that comes late
    corrects the versions already written for its user.
    """
    run = run or StreamRun(spark, "profile-history")
    history = revised_by_key(stream_table(spark, folder, "profile_updates"), run, "name", profile_versions)
    if history is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return history.select("name", "valid_from", "valid_to", "favorite_number", "favorite_color")


PROFILE_HISTORY_SQL = """
WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM profile_updates)
           QUALIFY row_number() OVER (PARTITION BY name, updated_at ORDER BY update_id DESC) = 1),
c AS (SELECT *, row_number() OVER w = 1 OR favorite_number IS DISTINCT FROM lag(favorite_number) OVER w
                OR favorite_color IS DISTINCT FROM lag(favorite_color) OVER w AS changed
      FROM r WINDOW w AS (PARTITION BY name ORDER BY updated_at))
SELECT name, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY name ORDER BY updated_at) AS valid_to,
       favorite_number, favorite_color
FROM c WHERE changed
"""
