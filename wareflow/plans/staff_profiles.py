"""Profiles of the staff data: columns of each extract, the directory of units, and turnover per department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareflow import schemas as S
from wareflow.functions.instants import collect_instants
from wareflow.functions.keys import key_of
from wareflow.operators.hierarchy import resolve_chains
from wareflow.operators.merge import latest_per_key
from wareflow.plans.personnel import staged_state
from wareflow.sources.parquet import read_named


def _numbered_extracts(hr: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """``hr`` with ``_at``, its extract's place in time; the list of extracts (one row a day); and their number."""
    times = collect_instants(hr, "extract_ts")
    index = hr.sparkSession.createDataFrame(list(enumerate(times)), "_at int, _micros bigint").select(
        "_at", F.timestamp_micros("_micros").alias("extract_ts"))
    return hr.join(F.broadcast(index), "extract_ts"), index, len(times)


def column_profiles(rows: DataFrame, columns: dict[str, Column], at: str, last: int) -> DataFrame:
    """Values per column of each numbered snapshot, and those that came or went since the one before.

    All columns are compared at once: each row becomes one (column, value) row for each column, equal ones are
    counted before they are shuffled, and each value ends up with the list of snapshots that hold it.  A value adds
    to ``new_values`` where the snapshot before lacks it, and to ``gone_values`` of the first one that lacks it again.
    """
    cells = rows.select(at, F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value")) for name, value in columns.items()])))
    held = (cells.groupBy("column_name", "value", at).agg(F.count("*").alias("n"))
            .groupBy("column_name", "value").agg(F.collect_list(F.struct(F.col(at).alias("at"), "n")).alias("held")))
    places = F.transform("held", lambda h: h["at"])
    known = F.col("value").isNotNull()

    def one_if(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    present = F.transform("held", lambda h: F.struct(
        h["at"].alias(at), h["n"].alias("rows"), F.when(known, 0).otherwise(h["n"]).alias("nulls"),
        one_if(known).alias("distinct_values"), one_if(known & ~F.array_contains(places, h["at"] - 1)).alias("new_values"),
        F.lit(0).alias("gone_values")))
    left = F.transform(
        F.filter("held", lambda h: known & (h["at"] < last) & ~F.array_contains(places, h["at"] + 1)),
        lambda h: F.struct((h["at"] + 1).alias(at), F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("nulls"),
                           F.lit(0).alias("distinct_values"), F.lit(0).alias("new_values"), F.lit(1).alias("gone_values")))
    counts = ["rows", "nulls", "distinct_values", "new_values", "gone_values"]
    return (held.select("column_name", F.inline(F.concat(present, left)))
            .groupBy(at, "column_name").agg(*[F.sum(c).alias(c) for c in counts]))


def extract_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, NULLs and distinct, new and gone values of every column of each extract.

    A truncated or shifted extract shows as many gone values before the sync marks staff inactive.  The earliest
    extract has nothing to be compared with.
    """
    hr, index, n = _numbered_extracts(read_named(spark, base_dir, "hr_extract").dropDuplicates(["extract_ts", "row_no"]))
    columns = {S.KEY: key_of(S.KEY), **{c: F.col(c) for c in S.PAYLOAD_COLUMNS}}
    found = column_profiles(hr, columns, "_at", n - 1).join(F.broadcast(index), "_at")
    later = F.col("_at") > 0
    return found.select("extract_ts", "column_name", "rows", "nulls", "distinct_values",
                        F.when(later, F.col("new_values")).alias("new_values"),
                        F.when(later, F.col("gone_values")).alias("gone_values"))


LEVELS = ["campus", "faculty", "department", "project"]


def directory_of(staff: DataFrame) -> DataFrame:
    """Codes of all unit levels with their usual names, in one pass over ``staff``.

    The usual name is the one that most rows carry (of equally frequent ones the first by code points), worked out
    for each language on its own; ``names_th`` and ``names_en`` count the names a code has, so that conflicts show.
    """
    names = staff.select(F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(f"{level}_code").alias("code"), F.lit(language).alias("language"),
                 F.col(f"{level}_name_{language}").alias("name")) for level in LEVELS for language in ("th", "en")])))
    counted = names.where("code is not null").groupBy("level", "code", "language", "name").agg(F.count("*").alias("n"))

    def of(language: str, value: Column) -> Column:
        return F.when((F.col("language") == language) & F.col("name").isNotNull(), value)

    ranked = F.struct(-F.col("n"), "name")
    return (counted.groupBy("level", "code")
            .agg(F.min(of("th", ranked))["name"].alias("name_th"), F.min(of("en", ranked))["name"].alias("name_en"),
                 F.count(of("th", F.lit(1))).alias("names_th"), F.count(of("en", F.lit(1))).alias("names_en"),
                 F.sum(F.when(F.col("language") == "th", F.col("n"))).alias("staff")))


def unit_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campuses, faculties, departments and projects of the active staff after today's staged sync."""
    return directory_of(staged_state(spark, base_dir).where(F.col(S.STATUS) == S.ACTIVE))


def group_turnover(members: DataFrame, key: str, group: str, at: str, last: int) -> DataFrame:
    """Who joined, left or moved between groups from each numbered snapshot to the next.

    ``members`` has one row per ``key`` and snapshot ``at``.  One ordered pass over each key's few snapshots tells what
    every row means for its own snapshot and for the next one; NULL is a group of its own.
    """
    order = Window.partitionBy(key).orderBy(at)
    before, after = F.lag(at).over(order) == F.col(at) - 1, F.lead(at).over(order) == F.col(at) + 1
    placed = members.select(
        at, group, F.coalesce(before, F.lit(False)).alias("was"), F.coalesce(after, F.lit(False)).alias("stays"),
        F.lag(group).over(order).eqNullSafe(F.col(group)).alias("from_here"),
        F.lead(group).over(order).eqNullSafe(F.col(group)).alias("stays_here"))
    steps = {"opening": (F.lit(False), F.lit(True)), "joined": (~F.col("was"), F.lit(False)),
             "departed": (F.lit(False), ~F.col("stays")), "moved_in": (F.col("was") & ~F.col("from_here"), F.lit(False)),
             "moved_out": (F.lit(False), F.col("stays") & ~F.col("stays_here")), "closing": (F.lit(True), F.lit(False))}

    def counted(place: Column, which: int) -> Column:
        return F.struct(place.alias(at), *[step[which].cast("int").alias(name) for name, step in steps.items()])

    return (placed.select(F.col(group), F.inline(F.array(counted(F.col(at), 0), counted(F.col(at) + 1, 1))))
            .where(F.col(at).between(1, last))
            .groupBy(at, group).agg(*[F.sum(name).alias(name) for name in steps]))


def department_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount of each department before and after every extract, and who joined, left or moved.

    closing = opening + joined + moved_in - departed - moved_out.
    """
    hr, index, n = _numbered_extracts(read_named(spark, base_dir, "hr_extract").where(F.col(S.KEY).isNotNull()))
    staff = latest_per_key(hr.select("_at", S.KEY, "department_code", "row_no"),
                           {"_n": F.col("_at"), "_k": key_of(S.KEY)}, ["row_no"])
    found = group_turnover(staff.select("_k", "department_code", "_at"), "_k", "department_code", "_at", n - 1)
    return found.join(F.broadcast(index), "_at").select(
        "extract_ts", "department_code", "opening", "joined", "departed", "moved_in", "moved_out", "closing")


def hierarchy_of(staff: DataFrame) -> DataFrame:
    """Advisor chains among ``staff``; an advisor who isn't among them counts as none."""
    own = staff.select(F.col(S.KEY), key_of(S.KEY).alias("id"), key_of("advisor_id").alias("advisor")).checkpoint()
    known = own.select(F.col("id").alias("advisor"), F.col("id").alias("parent"))
    chains = resolve_chains(own.join(known, "advisor", "left").select("id", "parent"))
    names = own.select(F.col("id").alias("top"), F.col(S.KEY).alias("top_code"))
    return chains.join(names, "top", "left").join(own.select("id", S.KEY), "id").select(
        S.KEY, "top_code", "level", F.col("children").alias("direct_advisees"), F.col("descendants").alias("all_advisees"))


def advisor_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who stands at the top of each active staff member's advisor chain, and how many people each has below them."""
    return hierarchy_of(staged_state(spark, base_dir).where(F.col(S.STATUS) == S.ACTIVE))
