"""Ranked search by words, one term at a time with a limited set of accumulators.

The terms of a query are taken rarest first.  Each document met gets an accumulator that sums what the
terms add to its score.  Once the terms still to come could not lift a new document to the k-th best
score so far, no accumulators are added; those in place are brought up to their exact scores, except where
even the most that is left would not be enough.  So the best documents and their scores are exact.

Documents are searched where they lie: each task works through its own, carries the k-th best score on from one
block of them to the next, and returns k documents for each query.  Scores follow BM25 in whole numbers
(``term_weight``, ``impact``), so that they are the same on every machine.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareflow.llm.batches import sliced, stretches
from wareflow.llm.linking import saved

# Letters, digits and all bytes beyond ASCII belong to terms; A-Z become a-z, the rest blanks.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))
QUERY_BYTES = 16 << 20  # of query text searched for in one pass over the documents
LOWEST_KEY = -2**63


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of ``text`` in order, in lists of bounded size."""
    for part in stretches(text.encode().translate(_TERM_BYTES)):
        yield part.split()


def term_weight(n_docs: int, n_holding: int) -> int:
    """What a term counts that ``n_holding`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def length_factor(n_terms: int, n_docs: int, n_all_terms: int) -> int:
    """How much a document's length damps its terms: 100 for one of average length."""
    return 25 + 75 * n_terms * n_docs // n_all_terms


def impact(occurrences: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What occurrences of a term add, per unit of its weight."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * factor)


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], text: str, key: str) -> DataFrame:
    """``id``, ``n_terms``, and the numbers (``terms``) and counts (``times``) of the terms in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in sliced(batches, "text"):
            sizes, found = [], []
            for value in batch.column(1).to_pylist():
                size, count = 0, Counter()
                for terms in terms_of(value or ""):
                    size += len(terms)
                    count.update(map(number, terms))
                count.pop(None, None)
                sizes.append(size)
                found.append(count)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array([t for c in found for t in c], pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array([n for c in found for n in c.values()], pa.int64()))],
                names=["id", "n_terms", "terms", "times"])

    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(LOWEST_KEY)).alias("id"),
                       F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "id bigint, n_terms bigint, terms array<int>, times array<bigint>")


class Postings:
    """The documents of one block by term, with the impact that each term has on them."""

    def __init__(self, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray, factors: np.ndarray, n_terms: int):
        doc = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(terms, kind="stable")
        self.docs = doc[order]
        self.impacts = impact(times, factors[doc])[order]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=n_terms))])
        self.n_docs = len(sizes)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (rising) that hold ``term``, and its impact on each."""
        at = slice(self.ends[term], self.ends[term + 1])
        return self.docs[at], self.impacts[at]

    def best(self, query: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best, and their exact scores, all of ``least`` or more.

        ``query`` has the terms, rarest first, and their weights; ``least`` is at least 1.
        """
        lists = [(docs, weight * impacts) for term, weight in query for docs, impacts in [self.of(term)] if len(docs)]
        most = [int(scores.max()) for _, scores in lists]
        left = sum(most)
        sums = np.zeros(self.n_docs, dtype=np.int64)
        taken = 0
        while taken < len(lists) and left >= least:
            docs, scores = lists[taken]
            sums[docs] += scores
            left -= most[taken]
            taken += 1
            if self.n_docs >= k:
                least = max(least, int(np.partition(sums, -k)[-k]))
        found = np.flatnonzero(sums + left >= least)
        totals = sums[found]
        for (docs, scores), top in zip(lists[taken:], most[taken:], strict=True):
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            totals += np.where(docs[at] == found, scores[at], 0)
            left -= top
            able = totals + left >= least
            found, totals = found[able], totals[able]
        return found, totals


def _search_block(docs: DataFrame, items: pa.Table, k: int, text: str, key: str) -> DataFrame:
    """The ``k`` best documents of each of ``items`` (``item``, ``text``)."""
    queries = [Counter(t for terms in terms_of(q or "") for t in terms) for q in items.column("text").to_pylist()]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for q in queries for t in q))}
    counts = saved(term_counts(docs, vocabulary, text, key), "term-counts")
    n_docs, n_all = counts.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(counts.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # one row a query term
    plans = []
    for query in queries:
        by_rarity = sorted((holding[vocabulary[t]], vocabulary[t], n) for t, n in query.items() if vocabulary[t] in holding)
        plans.append([(t, n * term_weight(n_docs, df)) for df, t, n in by_rarity])
    shared = docs.sparkSession.sparkContext.broadcast((plans, items.column("item").combine_chunks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans, names = shared.value
        none = np.empty(0, dtype=np.int64)
        best = [(none, none)] * len(plans)  # scores and ids, highest first
        for batch in batches:
            ids, lengths, terms = (batch.column(i) for i in range(3))
            factors = np.array([length_factor(n, n_docs, n_all) for n in lengths.to_pylist()], dtype=np.int64)
            block = Postings(terms.flatten().to_numpy(), batch.column(3).flatten().to_numpy(),
                             terms.value_lengths().to_numpy(), factors, len(vocabulary))
            ids = ids.to_numpy()
            for i, plan in enumerate(plans):
                scores, own = best[i]
                found, totals = block.best(plan, k, int(scores[-1]) if len(scores) == k else 1)
                if len(found):
                    scores, own = np.concatenate([scores, totals]), np.concatenate([own, ids[found]])
                    top = np.lexsort((own, -scores))[:k]
                    best[i] = scores[top], own[top]
        item = np.repeat(np.arange(len(plans)), [len(s) for s, _ in best])
        if len(item):
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(item)), pa.array(item), pa.array(np.concatenate([d for _, d in best])),
                 pa.array(np.concatenate([s for s, _ in best]))], names=["item", "number", "id", "score"])

    kind = dict(zip(items.schema.names, items.schema.types, strict=True))["item"]
    found = counts.where("size(terms) > 0").mapInArrow(
        run, f"item {'string' if pa.types.is_string(kind) else 'bigint'}, number bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_key``, ``rank`` (from 1), ``key``, ``score``.

    Only scores above 0 count; equal ones rank by rising ``key``, a whole number (null comes first).  Terms are runs
    of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case.  Null and empty texts hold no
    terms: such documents are found for nothing and don't count in the averages, such items have no rows.  Items
    equal in key and text count once; different texts under one key are ranked apart.  Documents with equal keys are
    ranked each.  Item keys are strings or whole numbers.  Other columns play no part.
    """
    kind = "string" if items.schema[item_key].dataType.simpleString() == "string" else "bigint"
    items = items.select(F.col(item_key).cast(kind).alias("item"), F.col(item_text).cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    found = [_search_block(docs, items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).toArrow(), k, text, key)
             for i in range(passes)]
    return reduce(DataFrame.union, found).select(
        F.col("item").alias(item_key), "rank", F.nullif("id", F.lit(LOWEST_KEY)).alias(key), "score")
