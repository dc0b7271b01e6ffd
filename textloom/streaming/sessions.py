"""Sessions of link activity on an arriving link log.

The work is Spark's own: session windows group the links, the state store keeps
open sessions and the link ids seen, and the watermark closes a session once no
link on time can join it any more.  Closed sessions are appended to a table that
the streaming checkpoint keeps free of gaps and repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SESSION_SCHEMA = "src bigint, started_at timestamp, ended_at timestamp, n_links bigint"
LATE_SCHEMA = "link_id bigint, src bigint, dst bigint, created_at timestamp, ingested_at timestamp"
# Clocks may be ahead by this much; one link from further ahead would close everyone's sessions.
HOURS_AHEAD = 24
MICROS_PER_HOUR = 3_600_000_000


def on_time(late_hours: int) -> Column:
    """Whether a link arrived at most ``late_hours`` after it was made, and not a day before."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    return delay.between(-HOURS_AHEAD * MICROS_PER_HOUR, late_hours * MICROS_PER_HOUR)


def link_sessions(links: DataFrame, gap_minutes: int = 30, late_hours: int = 72) -> DataFrame:
    """``(src, started_at, ended_at, n_links)`` of a batch or streaming link table.

    A link made ``gap_minutes`` or more after the one before it starts a new session
    of its ``src``.  Copies of a link count once, and late ones (see :func:`on_time`)
    not at all.  A stream must bring links in order of ``ingested_at``, and gives a
    session when it closes.  A row without ``link_id`` is a heartbeat: it counts
    nowhere but moves the watermark, so a quiet log can close its last sessions.
    """
    timely = links.where(on_time(late_hours)).select("link_id", "src", "created_at")
    timely = timely.withWatermark("created_at", f"{late_hours + HOURS_AHEAD} hours")
    once = timely.dropDuplicates(["link_id", "src", "created_at"])
    # Windows that only touch are merged, so they end just before the gap is complete.
    gap = f"{gap_minutes * 60 - 1} seconds 999999 microseconds"
    sessions = once.groupBy("src", F.session_window("created_at", gap)).agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count("link_id").alias("n_links")
    )
    return sessions.where("n_links > 0").select("src", "started_at", "ended_at", "n_links")


def _append(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(availableNow=True).start()


def start_link_session_stream(stream: DataFrame, root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append every session of ``stream`` to ``<root>/sessions`` when it closes."""
    return _append(link_sessions(stream, **kw), f"{root}/sessions", f"{checkpoint}/sessions")


def start_late_link_stream(stream: DataFrame, root: str, checkpoint: str, late_hours: int = 72) -> StreamingQuery:
    """Set the links of ``stream`` that arrive too late aside in ``<root>/late``."""
    late = stream.where(~on_time(late_hours)).select("link_id", "src", "dst", "created_at", "ingested_at")
    return _append(late, f"{root}/late", f"{checkpoint}/late")


def link_session_result(spark: SparkSession, root: str) -> DataFrame:
    """The sessions closed so far."""
    return spark.read.schema(SESSION_SCHEMA).parquet(f"{root}/sessions")


def late_links(spark: SparkSession, root: str) -> DataFrame:
    """The links set aside, copies of a link once."""
    return spark.read.schema(LATE_SCHEMA).parquet(f"{root}/late").distinct()
