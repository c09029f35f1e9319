"""Compare and merge the batch feed and the sensor topic, reading by reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.json_text import plan_barrier
from roadflow.functions.metrics import speed_in_kmh
from roadflow.operators.quality import is_valid_reading
from roadflow.operators.typed import distinct_rows
from roadflow.schemas import FEED_MEASURES


def reading_slots(typed: DataFrame, valid_messages: DataFrame) -> DataFrame:
    """Every (sensor_id, reading_time) of either side with its status.

    ``agreeing`` slots have a traffic volume that both sides delivered, ``differing`` ones
    have none; the rest are ``feed_only`` or ``topic_only``. Repeated readings count once,
    and readings without a sensor are left out.
    """
    # Checked before the shuffle, so that the other measures need not be shuffled, sorted and held.
    checked = typed.select("row_id", "sensor_id", F.col("timestamp").alias("reading_time"), "traffic_volume", is_valid_reading().alias("valid"))
    feed = distinct_rows(checked).where("valid")
    sides = [
        rows.where("sensor_id is not null").select("sensor_id", "reading_time", "traffic_volume", F.lit(i == 0).alias("feed"), F.lit(i == 1).alias("topic"))
        for i, rows in enumerate((feed, valid_messages))
    ]
    present = F.bool_or("feed").alias("feed"), F.bool_or("topic").alias("topic")
    volumes = sides[0].union(sides[1]).groupBy("sensor_id", "reading_time", "traffic_volume").agg(*present)
    slots = volumes.groupBy("sensor_id", "reading_time").agg(*present, F.bool_or(F.col("feed") & F.col("topic")).alias("common"))
    status = F.when(F.col("common"), "agreeing").when(F.col("feed") & F.col("topic"), "differing")
    return slots.select("sensor_id", "reading_time", status.when(F.col("feed"), "feed_only").otherwise("topic_only").alias("status"))


def slots_per_day(slots: DataFrame) -> DataFrame:
    """Slots of each status per calendar date."""
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("agreeing", "differing", "feed_only", "topic_only")]
    return slots.groupBy(F.to_date("reading_time").alias("reading_date")).agg(*counts)


def unified_history(typed: DataFrame, valid_messages: DataFrame) -> DataFrame:
    """One reading per sensor and time, whichever side delivered it.

    The measures all come from one reading: the feed's with the greatest row id, or without
    one the topic's latest by partition and offset. Speeds are in km/h. ``source`` tells where
    the pair occurs: feed, topic or both. Readings without a sensor are left out.
    """
    names = ["speed_kmh" if m == "traffic_speed" else m for m in FEED_MEASURES]
    # Behind the barrier, each cell is parsed once and not again for every condition on it.
    feed = plan_barrier(typed.select("row_id", "sensor_id", "timestamp", *FEED_MEASURES))
    feed = feed.where(is_valid_reading() & F.col("sensor_id").isNotNull()).withColumns({"speed_kmh": F.col("traffic_speed"), "reading_time": F.col("timestamp")})
    topic = valid_messages.where("sensor_id is not null").withColumn("speed_kmh", speed_in_kmh("traffic_speed", "speed_unit"))
    sides = []
    for rows, is_feed, order in ((feed, True, ("row_id", F.lit(0))), (topic, False, ("partition", "offset"))):
        first, second = (F.col(c) if isinstance(c, str) else c for c in order)
        reading = F.struct(F.lit(is_feed).alias("feed"), first.cast("long").alias("first"), second.cast("long").alias("second"), *names)
        sides.append(rows.select("sensor_id", "reading_time", reading.alias("reading"), F.lit(not is_feed).alias("topic")))
    best = sides[0].union(sides[1]).groupBy("sensor_id", "reading_time").agg(F.max("reading").alias("reading"), F.bool_or("topic").alias("topic"))
    source = F.when(F.col("reading.feed") & F.col("topic"), "both").when(F.col("topic"), "topic").otherwise("feed")
    return best.select("sensor_id", "reading_time", source.alias("source"), *[F.col(f"reading.{n}").alias(n) for n in names])
