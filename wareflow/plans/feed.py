"""Daily counter feed: landed HTTP responses into the append-only counter table.

Each landed response is assessed once (``feed_body_validation`` rules): a
response loads only when it is a 2xx JSON array whose every element is a
complete, well-typed record.  Loadable responses are exploded into one row
per record, converted (dates, counters rounded half away from zero,
offset-less update times read as Asia/Bangkok wall-clock) and numbered with
dense surrogate ids that continue the table's sequence.  Rejected responses
are kept in a quarantine table with their verdict.

Responses landed more than once (same ``response_id``) are one response.  Bodies
are parsed where they lie; copies are dropped from the small rows that come
of it, so no body is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow import schemas as S
from wareflow.functions.feed_json import (DEFAULT_SOURCE_TZ, RECORD_FIELDS, checked_records, element_maps,
                                          json_array, raw_fields, response_verdict)
from wareflow.functions.instants import Instant, to_micros, ts_lit
from wareflow.operators.bind import bind
from wareflow.operators.constraints import require_not_null
from wareflow.operators.ids import assign_ids, assign_ids_counted
from wareflow.session import ensure_checkpoint_dir, new_workspace
from wareflow.sources.http import append_to_landing, as_landed, fetch
from wareflow.sources.parquet import read_named
from wareflow.sources.tables import Table

RECORD_ORDER = ["fetched_at", "response_id", "pos"]
DEFAULT_RUN_TS = "2026-03-06T00:00:00+00:00"


# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------
def dedup_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; repeated landings are identical copies.

    ``dropDuplicates`` aggregates map-side first, so a response landed many
    times is collapsed in each partition before the shuffle.
    """
    return responses.dropDuplicates(["response_id"])


def drop_copies(rows: DataFrame, *key: str) -> DataFrame:
    """One row per ``key`` among rows that come from copies of a response.

    Copies are equal throughout, so texts can join the key: what is left to carry has a fixed width, which Spark
    aggregates by hashing instead of sorting.
    """
    texts = [name for name, kind in rows.dtypes if kind == "string" and name not in key]
    return rows.dropDuplicates([*key, *texts])


def classify(responses: DataFrame, *, first_only: bool = False,
             source_tz: str = DEFAULT_SOURCE_TZ, check_status: bool = True) -> DataFrame:
    """Add ``verdict``, ``n_records`` and ``_records``, the converted records (``first_only``: one at most).

    The body is parsed and converted once per row (``bind``): verdict, length and
    the later explosion all read the same columns, and a filter on the verdict
    cannot pull the parse back into itself.
    """
    parsed = bind(responses, {"_arr": json_array("body")})
    wanted = F.slice("_arr", 1, 1) if first_only else F.col("_arr")
    parsed = bind(parsed, {"_maps": element_maps(wanted)})
    parsed = bind(parsed, {"_records": checked_records(F.col("_maps"), source_tz)}).drop("_maps")
    status = "http_status" if check_status else F.lit(200)
    verdict = response_verdict(status, "body", first_only=first_only, source_tz=source_tz,
                               check_status=check_status, arr=F.col("_arr"), records=F.col("_records"))
    assessed = bind(parsed, {"verdict": verdict,
                             "n_records": F.when(F.col("_arr").isNotNull(), F.size("_arr"))})
    return assessed.drop("_arr")


def explode_records(classified: DataFrame, keep: Sequence[str], *,
                    first_only: bool = False) -> DataFrame:
    """Converted records of 'ok' responses: ``keep`` columns, ``pos`` and the record fields."""
    ok = classified.where(F.col("verdict") == "ok")
    records = F.slice("_records", 1, 1) if first_only else F.col("_records")
    rec = ok.select(*keep, F.posexplode(records).alias("pos", "_r"))
    return rec.select(*keep, "pos", *[F.col("_r")[c].alias(c) for c in RECORD_FIELDS])


def number_records(records: DataFrame, start: int, run_ts: Instant,
                   order_by: Sequence[str] = RECORD_ORDER) -> tuple[DataFrame, int]:
    """Counter-table rows with ids start+1, start+2, ... in ``order_by`` order, and their count."""
    numbered, n = assign_ids_counted(records, list(order_by), start)
    return numbered.select(
        "id", "txn_date", *S.COUNTERS, "updated_dt", ts_lit(run_ts).alias("data_updated_dt")), n


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected responses with their verdict, as the quarantine table stores them."""
    return (classified.where(F.col("verdict") != "ok")
            .select("response_id", "url", "fetched_at", "verdict", "n_records"))


def current_max_id(table: Table) -> int:
    """Largest id in the counter table.

    Every load records the largest id it handed out, so after the first load
    this needs no scan; before it, the id column is scanned.
    """
    marks = [m["max_id"] for m in table.current_meta() if "max_id" in m]
    if marks:
        return max(marks)
    row = table.read().agg(F.max("id").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])


QUARANTINE_COLUMNS = ["response_id", "url", "fetched_at"]


def assess_batch(responses: DataFrame, keep: Sequence[str], *, first_only: bool = False,
                 source_tz: str = DEFAULT_SOURCE_TZ, check_status: bool = True,
                 key: str | None = None) -> DataFrame:
    """Each response assessed and its records converted, in one pass over the bodies.

    One row per record of a loadable response and one row (``pos`` NULL) per
    rejected response, with ``verdict`` and ``n_records``; responses equal in
    ``key`` (one of ``keep``) count once.  The result is
    checkpointed, so the bodies are parsed once however many outputs (the
    records, the quarantine, the id numbering) read it.
    """
    ensure_checkpoint_dir(responses.sparkSession)
    classified = classify(responses, first_only=first_only, source_tz=source_tz,
                          check_status=check_status)
    ok = F.col("verdict") == "ok"
    rows = classified.select(*keep, "verdict", "n_records",
                             F.posexplode_outer(F.when(ok, F.col("_records"))).alias("pos", "_r"))
    found = rows.select(*keep, "verdict", "n_records", "pos", *[F.col("_r")[c].alias(c) for c in RECORD_FIELDS])
    return (found if key is None else drop_copies(found, key, "pos")).checkpoint(eager=True)


def load_batch(responses: DataFrame, counter: Table, quarantine: Table | None, run_ts: Instant,
               *, first_only: bool = False, source_tz: str = DEFAULT_SOURCE_TZ,
               batch_id: str | None = None, key: str = "response_id",
               order_by: Sequence[str] = RECORD_ORDER, check_status: bool = True,
               dedup: bool = True) -> DataFrame:
    """Validate a batch of landed responses and append its records once.

    Creates the counter table if absent.  Ids continue from the table's
    largest id, in ``order_by`` order (columns of the responses plus
    ``pos``).  The batch is checked (required columns) before the single
    append; rejected responses go to ``quarantine``.  ``check_status=False``
    accepts bodies that carry no HTTP status.  A ``batch_id`` already
    committed to the counter table adds nothing (replay protection); without
    one, every call appends.  Returns the appended rows.
    """
    counter.ensure()
    # A batch load appends again when rerun; only an explicit id makes it idempotent.
    batch_id = batch_id or f"load-{to_micros(run_ts)}-{uuid.uuid4().hex[:12]}"
    keep = [c for c in order_by if c != "pos"]
    if dedup and key not in keep:
        keep.append(key)
    if quarantine is not None:
        keep += [c for c in QUARANTINE_COLUMNS if c not in keep]
    assessed = assess_batch(responses, keep, first_only=first_only, source_tz=source_tz,
                            check_status=check_status, key=key if dedup else None)
    records = assessed.where(F.col("verdict") == "ok")
    start = current_max_id(counter)
    rows, n = number_records(records, start, run_ts, order_by)
    require_not_null(rows, list(S.DAILY_CASE_STAT_SPEC.required))
    if quarantine is not None:
        quarantine.ensure()
        quarantine.append(quarantined(assessed), batch_id=batch_id)
    counter.append(rows, batch_id=batch_id, meta={"max_id": start + n, "rows": n})
    return counter.read_batches([batch_id])


# ---------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------
def responses_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing table, as landed (repeated landings included), ready to be parsed on all cores.

    Landed files are parsed where they lie.  Only a table in fewer pieces than there are cores, such as a single
    small file, is dealt out first.
    """
    landed = read_named(spark, base_dir, "feed_responses")
    cores = spark.sparkContext.defaultParallelism
    return landed if landed.rdd.getNumPartitions() >= cores else landed.repartition(cores, "response_id")


def distinct_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing table with one row per response id."""
    return dedup_responses(read_named(spark, base_dir, "feed_responses"))


def verdicts_of(spark: SparkSession, base_dir: str, keep: Sequence[str] = (),
                source_tz: str = DEFAULT_SOURCE_TZ) -> DataFrame:
    """``response_id``, ``keep``, ``verdict`` and ``n_records`` of each distinct response."""
    classified = classify(responses_of(spark, base_dir), source_tz=source_tz)
    return drop_copies(classified.select("response_id", *keep, "verdict", "n_records"), "response_id")


def records_of(spark: SparkSession, base_dir: str, source_tz: str = DEFAULT_SOURCE_TZ,
               records: DataFrame | None = None) -> DataFrame:
    """Every converted record of every loadable distinct response.

    Reports pass ``records`` when the records were saved by ``save_records``,
    so a large landing table is parsed once per load rather than per report.
    """
    if records is not None:
        return records
    classified = classify(responses_of(spark, base_dir), source_tz=source_tz)
    found = explode_records(classified, ["response_id", "url", "fetched_at"])
    return drop_copies(found, "response_id", "pos")


RECORDS = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("url", T.StringType()),
     T.StructField("fetched_at", T.TimestampType()), T.StructField("pos", T.IntegerType()),
     T.StructField("txn_date", T.DateType())]
    + [T.StructField(c, T.IntegerType()) for c in S.COUNTERS]
    + [T.StructField("updated_dt", T.TimestampType())])


def save_records(spark: SparkSession, base_dir: str, location: str) -> DataFrame:
    """Parse the landing table once and keep its converted records as a table.

    The counter reports accept the result as ``records=``; at scale this
    replaces one parse of every landed body per report with a scan of the
    much smaller record table.
    """
    table = Table(spark, location, RECORDS)
    table.replace(records_of(spark, base_dir))
    return table.read()


def _counter_tables(spark: SparkSession, base_dir: str, label: str, workspace: str | None,
                    keep_existing: bool = True) -> tuple[Table, Table]:
    ws = workspace or new_workspace(spark, label)
    counter = Table(spark, f"{ws}/daily_case_stat", S.DAILY_CASE_STAT)
    if keep_existing:
        counter.ensure(read_named(spark, base_dir, "daily_case_stat"))
    return counter, Table(spark, f"{ws}/feed_quarantine", S.FEED_QUARANTINE)


# ---------------------------------------------------------------------------
# Loading jobs: (spark, base_dir) -> DataFrame
# ---------------------------------------------------------------------------
def feed_body_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict and array length of every distinct landed response."""
    return verdicts_of(spark, base_dir).select("response_id", "verdict", F.col("n_records").cast("int"))


def ingest_all(spark: SparkSession, base_dir: str, run_ts: Instant = DEFAULT_RUN_TS,
               workspace: str | None = None) -> DataFrame:
    """Append every record of every loadable response; returns the appended rows."""
    counter, quarantine = _counter_tables(spark, base_dir, "ingest-all", workspace)
    return load_batch(responses_of(spark, base_dir), counter, quarantine, run_ts)


def ingest_first(spark: SparkSession, base_dir: str, run_ts: Instant = DEFAULT_RUN_TS,
                 workspace: str | None = None) -> DataFrame:
    """Append only element 0 of each response whose first record is loadable."""
    counter, quarantine = _counter_tables(spark, base_dir, "ingest-first", workspace)
    return load_batch(responses_of(spark, base_dir), counter, quarantine, run_ts,
                      first_only=True)


def table_create_append(spark: SparkSession, base_dir: str, run_ts: Instant = DEFAULT_RUN_TS,
                        workspace: str | None = None) -> DataFrame:
    """The whole counter table after creating it if absent and appending one batch."""
    counter, quarantine = _counter_tables(spark, base_dir, "create-append", workspace)
    load_batch(responses_of(spark, base_dir), counter, quarantine, run_ts)
    return counter.read()


def ingest_split_loads(spark: SparkSession, base_dir: str,
                       split_at: Instant = "2026-02-01T00:00:00+00:00",
                       run_ts: Instant = DEFAULT_RUN_TS,
                       workspace: str | None = None) -> DataFrame:
    """Two successive loads split by landing time; the second reads what the first wrote.

    Run 1 loads responses landed before ``split_at`` (run time ``split_at``),
    run 2 the rest (run time ``run_ts``).  Returns the rows both runs appended.
    """
    counter, quarantine = _counter_tables(spark, base_dir, "split-loads", workspace)
    responses = responses_of(spark, base_dir)
    cut = ts_lit(split_at)
    load_batch(responses.where(F.col("landed_at") < cut), counter, quarantine, split_at,
               batch_id="run-1")
    load_batch(responses.where(F.col("landed_at") >= cut), counter, quarantine, run_ts,
               batch_id="run-2")
    return counter.read_batches(["run-1", "run-2"])


def stat_rebuild(spark: SparkSession, base_dir: str, run_ts: Instant = DEFAULT_RUN_TS,
                 workspace: str | None = None) -> DataFrame:
    """Rebuild the counter table from every landed response, replacing it atomically."""
    counter, quarantine = _counter_tables(spark, base_dir, "rebuild", workspace)
    assessed = assess_batch(responses_of(spark, base_dir), QUARANTINE_COLUMNS, key="response_id")
    rows, n = number_records(assessed.where(F.col("verdict") == "ok"), 0, run_ts)
    counter.replace(rows, batch_id=f"rebuild-{to_micros(run_ts)}", meta={"max_id": n, "rows": n})
    quarantine.replace(quarantined(assessed))
    return counter.read()


def surrogate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids the next load would give each record: (response_id, pos, id)."""
    assessed = assess_batch(responses_of(spark, base_dir), ["response_id", "fetched_at"], key="response_id")
    records = assessed.where(F.col("verdict") == "ok")
    start = _max_id(spark, base_dir)
    return assign_ids(records.select("response_id", "pos", "fetched_at"),
                      RECORD_ORDER, start).select("response_id", "pos", "id")


def _max_id(spark: SparkSession, base_dir: str) -> int:
    row = read_named(spark, base_dir, "daily_case_stat").agg(F.max("id").alias("m")).first()
    return 0 if row["m"] is None else int(row["m"])


# ---------------------------------------------------------------------------
# Parsing and landing reports
# ---------------------------------------------------------------------------
def json_all_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every element of every JSON-array body as raw text fields (status not checked)."""
    parsed = bind(responses_of(spark, base_dir).select("response_id", "body"),
                  {"_arr": json_array("body")})
    rows = parsed.where(F.col("_arr").isNotNull()).select(
        "response_id", F.posexplode("_arr").alias("pos", "_e"))
    m = F.from_json("_e", "map<string,string>")
    return (rows.select("response_id", F.col("pos").cast("int"), *raw_fields(m))
            .dropDuplicates(["response_id", "pos"]))


def json_first_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Element 0 of every non-empty JSON-array body as raw text fields."""
    parsed = bind(responses_of(spark, base_dir).select("response_id", "body"),
                  {"_arr": json_array("body")})
    rows = parsed.where(F.size("_arr") > 0)
    m = F.from_json(F.try_element_at("_arr", F.lit(1)), "map<string,string>")
    return rows.select("response_id", *raw_fields(m)).dropDuplicates(["response_id"])


def feed_dedup_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """One landing row per response id, all columns unchanged."""
    return distinct_responses(spark, base_dir)


def late_landings(spark: SparkSession, base_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Responses that reached the landing table more than an hour after the fetch."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return (read_named(spark, base_dir, "feed_responses")
            .where(delay_us > max_delay_seconds * 1_000_000)
            .select("response_id", "url", "fetched_at", "landed_at",
                    F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"))
            .dropDuplicates(["response_id"]))


def _endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "feed_endpoints")


def _endpoint_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    return _endpoints(spark, base_dir).select("url", "kind")


def feed_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses and records per (url, verdict), with the endpoint kind."""
    classified = verdicts_of(spark, base_dir, ["url"])
    per = (classified.groupBy("url", "verdict")
           .agg(F.count(F.lit(1)).alias("responses"),
                F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("records")))
    kinds = _endpoint_kinds(spark, base_dir)
    return per.join(kinds, "url", "left").select("url", "kind", "verdict", "responses", "records")


def body_size_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of body length per endpoint kind.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about 1/accuracy) and merges sketches map-side, so a kind holding
    most responses costs no more memory than a small one.
    """
    sized = (read_named(spark, base_dir, "feed_responses").where(F.col("body").isNotNull())
             .select("response_id", "url", F.length("body").alias("len")).dropDuplicates(["response_id"]))
    kinds = _endpoint_kinds(spark, base_dir)
    joined = sized.join(kinds, "url", "left").withColumn(
        "kind", F.coalesce("kind", F.lit("unregistered")))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("kind", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


# ---------------------------------------------------------------------------
# Counter reports
# ---------------------------------------------------------------------------
def latest_counters(records: DataFrame) -> DataFrame:
    """One row per (url, txn_date): the record with the greatest updated_dt.

    Ties go to the later fetch, then the greater response_id and position.
    An aggregate of ``max(struct(...))``, combined map-side, so an endpoint
    that publishes far more often than others costs no extra task memory.
    """
    packed = F.struct("updated_dt", "fetched_at", "response_id", "pos", *S.COUNTERS)
    return (records.groupBy("url", "txn_date")
            .agg(F.max(packed).alias("_r"), F.count(F.lit(1)).alias("versions"))
            .select("url", "txn_date", *[F.col("_r")[c].alias(c) for c in S.COUNTERS],
                    F.col("_r")["updated_dt"].alias("updated_dt"), "versions"))


def area_daily_counts(spark: SparkSession, base_dir: str,
                      records: DataFrame | None = None) -> DataFrame:
    """Current counters per endpoint and day, with how many versions were published."""
    return latest_counters(records_of(spark, base_dir, records=records))


def national_series(spark: SparkSession, base_dir: str, daily: str = "national_today",
                    timeline: str = "national_timeline") -> DataFrame:
    """One row of national counters for each calendar day, without gaps.

    A day's counters come from the endpoints of kind ``daily`` or, where those have none, of kind ``timeline``
    (``source`` says which); the record updated last counts.  Days that neither reports have NULLs.
    """
    kinds = _endpoint_kinds(spark, base_dir).where(F.col("kind").isin(daily, timeline))
    national = classify(responses_of(spark, base_dir).join(kinds, "url"))
    # Copies of a response can't change a maximum, so they need not be dropped first.
    rank = F.struct((F.col("kind") == daily).alias("_daily"), "updated_dt", "fetched_at", "response_id", "pos",
                    *S.COUNTERS, F.col("kind").alias("source"))
    days = (explode_records(national, ["response_id", "fetched_at", "kind"])
            .groupBy("txn_date").agg(F.max(rank).alias("_r")))
    span = days.agg(F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("txn_date"))
    return calendar.join(days, "txn_date", "left").select(
        "txn_date", *[F.col("_r")[c].alias(c) for c in [*S.COUNTERS, "updated_dt", "source"]])


def counter_revisions(spark: SparkSession, base_dir: str,
                      records: DataFrame | None = None) -> DataFrame:
    """(url, day) groups reported with more than one distinct tuple of counters."""
    tuples = (records_of(spark, base_dir, records=records)
              .groupBy("url", "txn_date", *S.COUNTERS).agg(F.count(F.lit(1)).alias("_n")))
    return (tuples.groupBy("url", "txn_date")
            .agg(F.count(F.lit(1)).alias("distinct_versions"),
                 F.min("new_case").alias("min_new_case"), F.max("new_case").alias("max_new_case"))
            .where(F.col("distinct_versions") > 1))


def rolling_new_cases(spark: SparkSession, base_dir: str, days: int = 7,
                      records: DataFrame | None = None) -> DataFrame:
    """Sum of new cases over each day and the six before it, per endpoint.

    The base has one row per (url, day), so a url's window partition is
    bounded by the number of calendar days, not by how much it publishes.
    """
    base = latest_counters(records_of(spark, base_dir, records=records))
    w = (Window.partitionBy("url").orderBy(F.unix_date("txn_date"))
         .rangeBetween(-(days - 1), 0))
    return base.select("url", "txn_date", "new_case",
                       F.sum("new_case").over(w).cast("bigint").alias("sum7"),
                       F.count(F.lit(1)).over(w).cast("int").alias("days7"))


def cumulative_check(spark: SparkSession, base_dir: str,
                     records: DataFrame | None = None) -> DataFrame:
    """Days where total_case differs from the previous day's total plus new_case.

    A day is flagged when the expected total cannot be computed (an input
    is NULL) or differs from the reported total, a NULL total included.
    """
    base = latest_counters(records_of(spark, base_dir, records=records))
    prev = base.select("url", F.date_add("txn_date", 1).alias("txn_date"),
                       F.col("total_case").alias("_prev_total"))
    j = base.join(prev, ["url", "txn_date"])
    expected = F.col("_prev_total").cast("bigint") + F.col("new_case").cast("bigint")
    return (j.select("url", "txn_date", "total_case", expected.alias("expected"))
            .withColumn("diff", F.col("total_case").cast("bigint") - F.col("expected"))
            .where(~F.col("expected").eqNullSafe(F.col("total_case").cast("bigint"))
                   | F.col("expected").isNull()))


def feed_coverage_gaps(spark: SparkSession, base_dir: str,
                       records: DataFrame | None = None) -> DataFrame:
    """(enabled url, day) pairs in the feed's date range with no loadable record."""
    # (url, day) pairs are few (bounded by endpoints x days); materialised once, they serve
    # both the date span and the anti-join without parsing the bodies twice.
    ensure_checkpoint_dir(spark)
    records = (records_of(spark, base_dir, records=records).select("url", "txn_date").distinct()
               .checkpoint(eager=True))
    span = records.agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "url string, day date")
    # The range is two scalars; each enabled endpoint row generates its own calendar.
    grid = (_endpoints(spark, base_dir).where(F.col("enabled"))
            .select("url", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("day")))
    seen = records.select("url", F.col("txn_date").alias("day"))
    return grid.join(seen, ["url", "day"], "left_anti")


def endpoint_freshness(spark: SparkSession, base_dir: str,
                       records: DataFrame | None = None) -> DataFrame:
    """Per registered endpoint: last loadable fetch, newest reported day, ok responses.

    A loadable response always carries at least one record, so all three
    figures come from the records alone.
    """
    per_url = (records_of(spark, base_dir, records=records).groupBy("url")
               .agg(F.max("fetched_at").alias("last_ok_fetch"),
                    F.max("txn_date").alias("newest_txn_date"),
                    F.count_distinct("response_id").alias("ok_responses")))
    return (_endpoints(spark, base_dir).select("url", "enabled")
            .join(per_url, "url", "left")
            .select("url", "enabled", "last_ok_fetch", "newest_txn_date",
                    F.coalesce("ok_responses", F.lit(0)).cast("bigint").alias("ok_responses")))


def backdated_records(spark: SparkSession, base_dir: str, local_tz: str = DEFAULT_SOURCE_TZ,
                      exclude_kinds: Sequence[str] = ("national_timeline",),
                      records: DataFrame | None = None) -> DataFrame:
    """Records about a day before the local calendar day they were fetched on."""
    records = records_of(spark, base_dir, records=records)
    kinds = _endpoint_kinds(spark, base_dir)
    local_day = F.to_date(F.convert_timezone(None, F.lit(local_tz), F.col("fetched_at")))
    j = records.join(kinds, "url", "left")
    j = j.where(F.col("kind").isNull() | ~F.col("kind").isin(*exclude_kinds))
    return (j.withColumn("_day", local_day).where(F.col("txn_date") < F.col("_day"))
            .select("response_id", F.col("pos").cast("int"), "url", "txn_date",
                    F.datediff("_day", "txn_date").cast("int").alias("days_late")))


def stat_latest_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """One counter-table row per day: the latest updated_dt, ties to the greater id."""
    stat = read_named(spark, base_dir, "daily_case_stat")
    rest = [c for c in stat.columns if c not in ("updated_dt", "id", "txn_date")]
    packed = F.struct("updated_dt", "id", *rest)
    return (stat.groupBy("txn_date").agg(F.max(packed).alias("_r"))
            .select(F.col("_r")["id"].alias("id"), "txn_date",
                    *[F.col("_r")[c].alias(c) for c in S.COUNTERS],
                    F.col("_r")["updated_dt"].alias("updated_dt"),
                    F.col("_r")["data_updated_dt"].alias("data_updated_dt")))


# ---------------------------------------------------------------------------
# Fetching
# ---------------------------------------------------------------------------
def http_fetch(spark: SparkSession, base_dir: str, timeout: float = 5.0,
               workspace: str | None = None, transport=None) -> DataFrame:
    """Fetch every enabled endpoint on the executors and land the responses.

    Responses (status and body, or the failure as a NULL status) are
    appended to the landing folder that the streaming ingest reads; the
    fetch runs once, inside that write.  Returns this run's landed rows.
    """
    import datetime as dt

    landing = (workspace or new_workspace(spark, "http-fetch")) + "/landing"
    enabled = _endpoints(spark, base_dir).where(F.col("enabled")).select("url")
    run = dt.datetime.now(dt.timezone.utc)
    append_to_landing(as_landed(fetch(enabled, timeout=timeout, transport=transport), run), landing)
    return (spark.read.schema(S.FEED_RESPONSES).parquet(landing)
            .where(F.col("landed_at") == ts_lit(run)))


def quarantine_report(spark: SparkSession, base_dir: str, run_ts: Instant = DEFAULT_RUN_TS,
                      workspace: str | None = None, local_tz: str = DEFAULT_SOURCE_TZ) -> DataFrame:
    """Rejected responses per endpoint, local fetch day and verdict, to follow the feed's quality.

    Loads the landed feed and reads the quarantine table that the load has filled.  A response
    that was loaded again, with the same ``workspace``, counts once.
    """
    counter, quarantine = _counter_tables(spark, base_dir, "quarantine", workspace)
    load_batch(responses_of(spark, base_dir), counter, quarantine, run_ts)
    day = F.to_date(F.convert_timezone(None, F.lit(local_tz), F.col("fetched_at")))
    return (quarantine.read().dropDuplicates(["response_id"])
            .groupBy("url", day.alias("day"), "verdict")
            .agg(F.count(F.lit(1)).alias("responses"), F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched")))


def feed_daily_health(spark: SparkSession, base_dir: str,
                      local_tz: str = DEFAULT_SOURCE_TZ) -> DataFrame:
    """Per local fetch day and endpoint kind: responses, loadable and rejected, records, worst delay.

    A daily view of the feed's quality: how many distinct responses arrived,
    how many would load, how many records they carry, and the longest time
    between fetch and landing (seconds, rounded down).
    """
    assessed = verdicts_of(spark, base_dir, ["url", "fetched_at", "landed_at"], source_tz=local_tz)
    day = F.to_date(F.convert_timezone(None, F.lit(local_tz), F.col("fetched_at")))
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 1_000_000)
    ok = F.col("verdict") == "ok"
    per = (assessed.select("url", day.alias("fetch_day"), ok.alias("_ok"), "n_records",
                           delay.alias("_delay"))
           .join(_endpoint_kinds(spark, base_dir), "url", "left")
           .withColumn("kind", F.coalesce("kind", F.lit("unregistered"))))
    return per.groupBy("fetch_day", "kind").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("_ok"), 1)).alias("ok_responses"),
        F.count(F.when(~F.col("_ok"), 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("n_records"))), F.lit(0))
        .cast("bigint").alias("records"),
        F.max("_delay").cast("bigint").alias("max_delay_seconds"))
