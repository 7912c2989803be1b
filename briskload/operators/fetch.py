"""Parallel calls to a lookup service, one per id batch.

The caller supplies ``fetch(ids_text, ds) -> body_text``. Batches are spread over ``parallelism``
tasks, which call it in an Arrow-batched ``mapInPandas``. A call that fails is tried again; one that
keeps failing gives a row with its error and no body, so that the caller can hold back that run and
later ones, but not earlier ones. Tasks can be repeated, so ``fetch`` must be safe to call twice for
the same batch; write the bodies once (``sources.archive.RawArchive``) before anything reads them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSES = "ds date, chunk_no bigint, fetched_at timestamp_ntz, body string, error string"
ATTEMPTS = 3
SECONDS_BETWEEN = 1.0


def call_service(batches: DataFrame, fetch: Callable[[str, object], str], parallelism: int, attempts: int = ATTEMPTS,
                 pause: float = SECONDS_BETWEEN) -> DataFrame:
    """One row per (ds, batch_no, ids) row; ``chunk_no`` is the batch number, ``error`` NULL on success."""

    def answer(ids: str, ds) -> tuple[str | None, str | None]:
        for left in range(attempts - 1, -1, -1):
            try:
                return fetch(ids, ds), None
            except Exception as err:  # whatever the service or its client raises ends this call only
                if not left:
                    return None, f"{type(err).__name__}: {err}"
                time.sleep(pause)
        raise ValueError("attempts must be 1 or more")

    def call(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ds, number, ids in zip(frame["ds"], frame["batch_no"], frame["ids"], strict=True):
                body, error = answer(ids, ds)
                yield pd.DataFrame({"ds": [ds], "chunk_no": [int(number)], "fetched_at": [pd.Timestamp.now("UTC").tz_localize(None)],
                                    "body": [body], "error": [error]})

    spread = batches.select("ds", "batch_no", "ids").repartition(parallelism, "ds", "batch_no")
    return spread.mapInPandas(call, RESPONSES)


def fetch_batches(batches: DataFrame, fetch: Callable[[str, object], str], parallelism: int, attempts: int = ATTEMPTS,
                  pause: float = SECONDS_BETWEEN) -> DataFrame:
    """One response body per id batch, with its fetch time; any call that keeps failing fails the job."""
    answers = call_service(batches, fetch, parallelism, attempts, pause)
    failed = F.raise_error(F.concat(F.lit("lookup of run "), F.col("ds").cast("string"), F.lit(" failed: "), F.col("error")))
    body = F.when(F.col("error").isNotNull(), failed.cast("string")).otherwise(F.col("body"))
    return answers.select("ds", "chunk_no", "fetched_at", body.alias("body"))
