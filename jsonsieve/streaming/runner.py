"""Running groups of streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NoReturn, TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

T = TypeVar("T")


def stop_all(queries: Sequence[StreamingQuery], reason: str) -> NoReturn:
    """Stop every query that still runs, then raise."""
    for q in queries:
        if q.isActive:
            q.stop()
    raise RuntimeError(reason)


def await_all(spark: SparkSession, queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query has stopped; if one fails, stop the rest and raise.

    Only the given queries are watched, so other queries of the session do not
    interfere.
    """
    pending = list(queries)
    while pending:
        for q in pending:
            if q.isActive:
                try:
                    q.awaitTermination(poll_seconds)
                except Exception as err:  # the query failed; the others must stop too
                    stop_all(queries, f"query {q.name} failed: {err}")
        failed = [q for q in queries if not q.isActive and q.exception() is not None]
        if failed:
            stop_all(queries, f"query {failed[0].name} failed: {failed[0].exception()}")
        pending = [q for q in pending if q.isActive]


def with_session_conf(spark: SparkSession, settings: dict[str, str], start: Callable[[], T]) -> T:
    """Run ``start`` (which starts queries) with session settings changed, then put them back.

    A streaming query takes such settings when it starts.
    """
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_stateful(spark: SparkSession, start: Callable[[], StreamingQuery],
                   partitions: int | None = None) -> StreamingQuery:
    """Start a stateful query with ``partitions`` state partitions, by default as many as
    the session's shuffles have.

    A streaming query keeps the shuffle partition count it first started with
    (it is recorded in its checkpoint), so the session setting is changed only
    while the query starts and then put back.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    return with_session_conf(spark, settings, start)
