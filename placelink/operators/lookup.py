"""Rate-limited lookups against an external service, as Spark tasks.

``lookup`` turns a request table into a response table: the requests are
hash-partitioned into ``tasks`` partitions and each task calls ``fetch`` for
its rows, pacing itself at ``calls_per_second / tasks`` so the whole job keeps
the service's rate. Every row yields a response row (status, payload, UTC
call time, error text); a failed call is a row, never a gap, and never
borrows another row's response.

Calls have side effects (they are paid), and Spark may run a task again
after a failure, so delivery is at least once. Callers should write the
response table once and derive everything else from the written data.
``fetch`` receives the request text and returns ``(status, body)``; it holds
its own credentials, which therefore never appear in a column.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = (
    "meta_osm_id bigint, request string, status int, response string, "
    "created_at timestamp_ntz, error string"
)

Fetch = Callable[[str], tuple[int, str]]


def _ship_by_value(fn: Callable) -> None:
    """Pickle ``fn``'s module by value, so executors need not have it installed."""
    name = getattr(fn, "__module__", None)
    module = sys.modules.get(name or "")
    if module is not None and name not in ("__main__", "builtins") and not name.startswith("pyspark"):
        cloudpickle.register_pickle_by_value(module)


def lookup(
    requests: DataFrame,
    fetch: Fetch | DataFrame,
    key: str = "meta_osm_id",
    request_col: str = "request",
    calls_per_second: float = 10.0,
    tasks: int = 4,
) -> DataFrame:
    """One ``fetch`` call per request row; see the module docstring.

    ``fetch`` may also be a table of recorded answers (``answered``).
    """
    if isinstance(fetch, DataFrame):
        return answered(requests.select(F.col(key).alias("meta_osm_id"), F.col(request_col).alias("request")), fetch)
    if calls_per_second <= 0 or tasks < 1:
        raise ValueError("calls_per_second must be positive and tasks at least 1")
    gap = tasks / calls_per_second
    _ship_by_value(fetch)

    def run(batches: Iterator) -> Iterator:
        # Self-contained: runs in Python workers that may not have this
        # package installed.
        import datetime as dt
        import time

        import pandas as pd

        last = 0.0
        for pdf in batches:
            out = {"meta_osm_id": [], "request": [], "status": [], "response": [], "created_at": [], "error": []}
            for k, req in zip(pdf[key].tolist(), pdf[request_col].tolist()):
                wait = last + gap - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                status, body, err = None, None, None
                try:
                    status, body = fetch(req)
                except Exception as exc:
                    err = f"{type(exc).__name__}: {exc}"
                out["meta_osm_id"].append(k)
                out["request"].append(req)
                out["status"].append(status)
                out["response"].append(body)
                out["created_at"].append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                out["error"].append(err)
            yield pd.DataFrame(out).astype({"status": "Int32"})

    rows = requests.select(F.col(key).alias(key), F.col(request_col).alias(request_col))
    return rows.repartition(tasks, key).mapInPandas(run, RESPONSE_SCHEMA)


def answered(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Responses to ``requests`` from recorded ``answers`` (``request``,
    ``status``, ``response``, ``answered_at`` and perhaps ``answer_id``),
    without calling a service.

    Of several answers to one request the latest counts, then the one with the
    largest ``answer_id``. A request without an answer is a failed call.
    """
    order = [c for c in ("answered_at", "answer_id", "response", "status") if c in answers.columns]
    latest = answers.groupBy("request").agg(F.max(F.struct(*order)).alias("_answer"))
    rows = requests.join(latest, "request", "left")
    return rows.select(
        "meta_osm_id", "request", F.col("_answer.status").cast("int").alias("status"), "_answer.response",
        F.col("_answer.answered_at").alias("created_at"),
        F.when(F.col("_answer").isNull(), "no recorded answer").alias("error"))


def successful(responses: DataFrame) -> DataFrame:
    """Responses with HTTP status 200, as log rows (key, payload, time)."""
    return responses.where(F.col("status") == 200).select("meta_osm_id", "response", "created_at")
