"""Credentials in texts, told apart by who else holds them.

Three patterns find what looks like a credential, and a fourth finds long tokens that mix
letters and digits.  A value that many owners hold, or that stands in many repositories of
one, was copied from a tutorial or a sample file; one that stays in few places looks live.
So the hash of every candidate value is counted over the whole corpus by distinct owners and
repositories, and the values that have few of both get a span of their own.

SQL functions only.  Matches are counted in code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, TOKEN, LIVE = "assign", "access", "hex", "token", "live"
KINDS = [ASSIGN, ACCESS, HEX, LIVE]

# What each kind looks like, and how long its value has to be.
PATTERNS = {
    ASSIGN: r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"(AKIA[A-Z0-9]+)",
    HEX: r"([0-9a-f]{32,})",
    TOKEN: r"([A-Za-z0-9+/_-]{20,})",
}
LENGTHS = {ASSIGN: 8, ACCESS: 16, HEX: 32, TOKEN: 20}
# A text without any of these has no match of any kind.
ANY = r"""(?i:passw(?:or)?d|secret|token|api_?key)["']?\x20*[:=]|[A-Za-z0-9+/_-]{16,}"""
MAX_OWNERS = 2
MAX_REPOSITORIES = 10

_MARK, _OTHER = "\x01", "\x02"


def _cut(text: Column, pattern: str) -> Column:
    """The text in parts: before the first match, the match, up to the next, and so on."""
    plain = F.translate(text, _MARK, _OTHER)  # no pattern matches either
    return F.split(F.regexp_replace(plain, pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)


def find_candidates(texts: DataFrame) -> DataFrame:
    """Every match in ``text``: ``row``, ``kind``, ``start``, ``end``, ``value_start``, ``value_hash``, and ``owner``, ``repo``.

    Matches of a kind are the leftmost ones that do not overlap; those with too short a value are
    dropped afterwards.  A token counts if it has both a letter and a digit.
    """
    hit = texts.where(F.col("text").rlike(ANY))
    by_kind = F.array(*(F.struct(F.lit(k).alias("kind"), _cut(F.col("text"), p).alias("parts")) for k, p in PATTERNS.items()))
    parts = (hit.select("row", "owner", "repo", F.inline(by_kind)).where(F.size("parts") > 1)
             .select("row", "owner", "repo", "kind", F.posexplode("parts").alias("i", "part")))
    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    placed = (parts.withColumn("start", F.coalesce(F.sum(F.length("part").cast("bigint")).over(before), F.lit(0)))
              .where(F.col("i") % 2 == 1))
    value = F.lit(None).cast("string")
    for kind, pattern in PATTERNS.items():
        value = F.when(F.col("kind") == kind, F.regexp_extract("part", pattern, 1)).otherwise(value)
    least = F.lit(None).cast("int")
    for kind, n in LENGTHS.items():
        least = F.when(F.col("kind") == kind, n).otherwise(least)
    end = F.col("start") + F.length("part")
    return (placed.withColumn("value", value).withColumn("least", least)
            .where((F.length("value") >= F.col("least"))
                   & ((F.col("kind") != TOKEN) | F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")))
            .select("row", "owner", "repo", "kind", "start", end.alias("end"),
                    (end - F.length("value")).alias("value_start"), F.sha2("value", 256).alias("value_hash")))


def ownership(candidates: DataFrame) -> DataFrame:
    """``value_hash``, ``n_owners`` and ``n_repositories`` of each value, over all candidates.

    Counted in steps, so a value that fills a third of the corpus is summed up where it lies.
    Null owners count as one owner, null repositories as one repository of their owner.
    """
    held = candidates.groupBy("value_hash", "owner", "repo").agg(F.lit(1).alias("one"))
    per_owner = held.groupBy("value_hash", "owner").agg(F.count("*").alias("repos"))
    return per_owner.groupBy("value_hash").agg(F.count("*").alias("n_owners"), F.sum("repos").alias("n_repositories"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"], s["end"])), ",")


def scan_secrets(df: DataFrame, text: str = "text", key: str = "doc_id", owner: str = "source",
                 repo: str | None = None, max_owners: int = MAX_OWNERS,
                 max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Credentials in each row of ``df``.

    Returns ``key``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the spans of these three
    kinds), ``spans`` (``kind:start:end``, by start, then kind, comma-joined), ``n_live``, ``n_copied`` and ``holders``.
    Apart from the three kinds, ``spans`` has ``live`` ones: values that at most ``max_owners`` owners hold, in at
    most ``max_repositories`` repositories, in the whole of ``df``; ``n_copied`` counts the places of all other values.
    ``holders`` has ``start``, ``end``, ``n_owners`` and ``n_repositories`` of each value.  ``repo`` names the column that
    tells an owner's repositories apart, by default ``key``.  Null texts count as empty; repeated keys stay
    repeated rows, each with the matches of all of them.
    """
    texts = df.select(F.col(key).alias("row"), F.col(owner).cast("string").alias("owner"),
                      F.col(repo or key).cast("string").alias("repo"), F.col(text).cast("string").alias("text"))
    candidates = find_candidates(texts)
    judged = candidates.join(ownership(candidates), "value_hash")
    live = (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)
    rank = sum(F.when(F.col("kind") == k, i).otherwise(0) for i, k in enumerate(KINDS))
    base = F.when(F.col("kind") != TOKEN, F.struct("start", rank.alias("rank"), "end"))
    own = F.when(live, F.struct(F.col("value_start").alias("start"), F.lit(len(KINDS) - 1).alias("rank"), "end"))
    found = judged.groupBy("row").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS[:-1]),
        F.array_sort(F.collect_list(base)).alias("base"), F.array_sort(F.collect_set(own)).alias("live"),
        F.size(F.collect_set(F.when(~live, F.struct("value_start", "end")))).cast("bigint").alias("n_copied"),
        F.array_sort(F.collect_set(F.struct(F.col("value_start").alias("start"), "end", "n_owners", "n_repositories"))).alias("holders"))
    no_spans = F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")
    base_spans, live_spans = F.coalesce("base", no_spans), F.coalesce("live", no_spans)
    return df.select(F.col(key).alias("row")).join(found, "row", "left").select(
        F.col("row").alias(key), *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS[:-1]),
        F.sha2(_joined(base_spans), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat(base_spans, live_spans))).alias("spans"),
        F.size(live_spans).cast("bigint").alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
        F.coalesce("holders", F.array().cast(found.schema["holders"].dataType)).alias("holders"))
