"""The first copy of every request, kept apart from its repeats by keyed streaming state.

Spark's state store remembers which request ids have arrived.  It looks up only the ids of
the current micro-batch, so a micro-batch costs the same however long the stream has run,
also after a restart from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROW = "request_id long, sent long, no_body boolean, body string"
_ORDER = ["sent", "no_body", "body"]
_NEVER = -(1 << 63)
_STORE = "spark.sql.streaming.stateStore.providerClass"
_STORE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which writes changes only and may outgrow the memory."""
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, _STORE_ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STORE)
        else:
            spark.conf.set(_STORE, before)


def _drop_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per id of each Arrow batch, so that a request sent a million times does not fill one task."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by([(name, "ascending") for name in ["request_id", *_ORDER]])
        first = table.group_by("request_id", use_threads=False).aggregate([(name, "first") for name in _ORDER])
        yield from first.rename_columns(["request_id", *_ORDER]).to_batches()


def _settle(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The earliest copy of an id that no earlier micro-batch has held; nothing for all others."""
    if state.exists:
        return
    best = min(min(zip(*(frame[name].tolist() for name in _ORDER))) for frame in frames)
    state.update((True,))
    yield pd.DataFrame([(key[0], *best)], columns=["request_id", *_ORDER])


def new_requests(stream: DataFrame) -> DataFrame:
    """``request_id, sent_at, body``: one row per id, in the first micro-batch that holds it.

    Of several copies there, the earliest ``sent_at`` counts (NULL before all others), then
    the smallest body, a NULL body last.  Rows without an id are one request.
    """
    rows = stream.select("request_id", F.coalesce(F.unix_micros("sent_at"), F.lit(_NEVER)).alias("sent"),
                         F.col("body").isNull().alias("no_body"), F.coalesce("body", F.lit("")).alias("body"))
    settled = rows.mapInArrow(_drop_copies, _ROW).groupBy("request_id").applyInPandasWithState(
        _settle, _ROW, "seen boolean", "append", "NoTimeout")
    return settled.select(
        "request_id", F.when(F.col("sent") != _NEVER, F.timestamp_micros("sent")).alias("sent_at"),
        F.when(~F.col("no_body"), F.col("body")).alias("body"))
