"""Fetch URLs on the executors and land the raw responses.

Each row of a request table is fetched by the executor that holds it
(``mapInPandas``), with a timeout, so thousands of endpoints are fetched in
parallel and a slow endpoint holds one task slot at most ``timeout``
seconds.  Responses are landed as they are, status and body included, and
never parsed here: parsing reads the landed copy, so a retried task or a
re-run never needs to fetch again.  Error statuses and failures are landed
too (a failure as a NULL status with the error text), so the loader can
report them.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow import schemas as S
from wareflow.functions.instants import Instant, ts_lit
from wareflow.sources.tables import conform_to

# (url, timeout seconds) -> (status or None, content type, body text, error text)
Transport = Callable[[str, float], tuple]

FETCHED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


# The fetch function runs in Python workers; pickling this module's functions
# by value lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def urllib_transport(url: str, timeout: float) -> tuple:
    """GET with the standard library; non-2xx statuses are returned, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            raw = resp.read()
            ctype = resp.headers.get("Content-Type")
            charset = resp.headers.get_content_charset() or "utf-8"
            return resp.status, ctype, raw.decode(charset, errors="replace"), None
    except urllib.error.HTTPError as err:
        raw = err.read() if err.fp is not None else b""
        ctype = err.headers.get("Content-Type") if err.headers else None
        return err.code, ctype, raw.decode("utf-8", errors="replace"), None
    except Exception as err:  # timeouts, DNS and connection failures
        return None, None, None, f"{type(err).__name__}: {err}"


def _fetcher(transport: Transport, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url in batch["url"]:
                fetched = pd.Timestamp(dt.datetime.now(dt.timezone.utc))
                status, ctype, body, error = transport(url, timeout)
                out.append((url, fetched, status, ctype, body, error))
            yield pd.DataFrame(out, columns=FETCHED.names).astype({"http_status": "Int32"})
    return run


def fetch(requests: DataFrame, *, url_col: str = "url", timeout: float = 10.0,
          transport: Transport | None = None, parallelism: int | None = None) -> DataFrame:
    """One response row per request row: url, fetched_at, http_status, content_type, body, error.

    Requests are hash-partitioned by url so the fetches spread over
    ``parallelism`` tasks (default: the session's shuffle partitions).
    """
    spark = requests.sparkSession
    n = parallelism or int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = requests.select(F.col(url_col).alias("url")).repartition(n, "url")
    return urls.mapInPandas(_fetcher(transport or urllib_transport, timeout), FETCHED)


def as_landed(responses: DataFrame, landed_at: Instant) -> DataFrame:
    """Landing-table rows: a response id per fetch, and one landing time per run."""
    rid = F.xxhash64("url", F.unix_micros("fetched_at"))
    return responses.select(rid.alias("response_id"), "url", "fetched_at",
                            ts_lit(landed_at).alias("landed_at"), "http_status",
                            "content_type", "body")


def append_to_landing(responses: DataFrame, landing_path: str, num_files: int | None = None) -> None:
    """Append landed responses to the landing folder that the streaming ingest reads.

    Spark's file commit makes the new files appear together when the write
    succeeds, so a stream never picks up half a landing.
    """
    out = conform_to(responses, S.FEED_RESPONSES)
    if num_files:
        out = out.repartition(num_files)
    out.write.mode("append").parquet(landing_path)


def read_raw_bodies(spark, path: str) -> DataFrame:
    """Responses landed as raw files, one body per file: ``source_file``, ``body``.

    ``wholetext`` keeps each file as one value, so a pretty-printed body is
    never split into lines; files are read in parallel, one task per split.
    """
    return spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("source_file"), F.col("value").alias("body"))
