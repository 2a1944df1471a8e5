"""Carts left without a checkout, reported while the view stream arrives.

Each member has a small kept state: the open cart and the views that may still
be overtaken by earlier ones. Views are settled in order of their time once the
watermark has passed them, and a timer ends a cart a day after its last view.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from storelens.session import fresh_dir
from storelens.streaming.runner import append_to, read_sink, state_in_rocksdb, stream_table

#: Views may arrive so much later than the newest one.
LATENESS = "6 hours"
DAY_MS = 24 * 3600 * 1000

#: First and last view of the open cart in microseconds (null: none), and unsettled views with whether each is a checkout.
STATE = "opened bigint, last bigint, waiting array<struct<at: bigint, checkout: boolean>>"
CART = "member_sk bigint, opened bigint, last bigint"


class CartKeeper(StatefulProcessor):
    """Keeps the open cart of a member and gives a row for each cart that is abandoned."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("cart", STATE)

    def handleInitialState(self, key: Any, initialState: Row, timerValues: Any) -> None:
        self._keep(initialState["opened"], initialState["last"], set())

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        opened, last, waiting = self._state()
        waiting |= {(r["at"], r["checkout"]) for r in rows}
        return self._settle(key, opened, last, waiting, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        return self._settle(key, *self._state(), timerValues.getCurrentWatermarkInMs())

    def _state(self) -> tuple[int | None, int | None, set[tuple[int, bool]]]:
        opened, last, waiting = self.state.get() if self.state.exists() else (None, None, [])
        return opened, last, {(at, checkout) for at, checkout in waiting}

    def _settle(self, key: Any, opened: int | None, last: int | None, waiting: set[tuple[int, bool]], now: int) -> Iterator[Row]:
        """Go through the views up to ``now`` in order; at the same time, a checkout comes last."""
        over = []
        for at, checkout in sorted(v for v in waiting if v[0] // 1000 <= now):
            waiting.remove((at, checkout))
            if opened is not None and at - last > DAY_MS * 1000:
                over.append((opened, last))
                opened = None
            if checkout:
                opened = last = None
            else:
                opened, last = at if opened is None else opened, at
        if opened is not None and last // 1000 + DAY_MS <= now:
            over.append((opened, last))
            opened = None
        self._keep(opened, last, waiting)
        return iter([Row(member_sk=key[0], opened=a, last=b) for a, b in over])

    def _keep(self, opened: int | None, last: int | None, waiting: set[tuple[int, bool]]) -> None:
        """Store what is undecided and a timer for what is decided next; forget members without either."""
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if opened is None and not waiting:
            self.state.clear()
            return
        self.state.update((opened, last if opened is not None else None, sorted(waiting)))
        times = [at // 1000 for at, _ in waiting] + ([last // 1000 + DAY_MS] if opened is not None else [])
        self.handle.registerTimer(min(times) - 1)  # the watermark has to be beyond a timer

    def close(self) -> None:
        pass


def _path(url: Column) -> Column:
    """A URL's path in lower case, without query and one final slash."""
    return F.regexp_replace(F.lower(F.substring_index(url, "?", 1)), r"/\z", "")


def abandoned(views: DataFrame, open_carts: DataFrame | None = None) -> DataFrame:
    """Carts of a view stream that saw neither a cart nor a checkout view for a day.

    ``open_carts(member_sk, opened_ts, last_cart_ts)`` are carts that were open
    before the stream began. Anonymous views don't count, and views more than
    six hours late may be missed. The stream has to run with its state in
    RocksDB (``state_in_rocksdb``).
    """
    # The condition names view_ts, so that it stays behind the watermark, which follows all views.
    wanted = F.when(F.col("view_ts").isNotNull(), F.col("member_sk").isNotNull() & F.col("path").isin("/cart", "/checkout"))
    visits = views.select("view_ts", "member_sk", _path(F.col("url")).alias("path")).withWatermark("view_ts", LATENESS).where(wanted)
    visits = visits.select("member_sk", "view_ts", F.unix_micros("view_ts").alias("at"), (F.col("path") == "/checkout").alias("checkout"))
    initial = None
    if open_carts is not None:
        initial = open_carts.select("member_sk", F.unix_micros("opened_ts").alias("opened"),
                                    F.unix_micros("last_cart_ts").alias("last")).groupBy("member_sk")
    carts = visits.groupBy("member_sk").transformWithState(CartKeeper(), CART, "Append", "EventTime", initial)
    return carts.select("member_sk", F.timestamp_micros("opened").alias("opened_ts"), F.timestamp_micros("last").alias("last_cart_ts"))


def abandoned_carts(spark: SparkSession, root: str, open_carts: DataFrame | None = None) -> DataFrame:
    """Abandoned carts of all landed views, read as a stream."""
    base = fresh_dir(spark, "abandoned_carts")
    carts = abandoned(stream_table(spark, root, "page_views"), open_carts)
    with state_in_rocksdb(spark):
        append_to(carts, f"{base}/sink", f"{base}/checkpoint")
    return read_sink(spark, f"{base}/sink", carts.schema)
