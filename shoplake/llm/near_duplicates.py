"""Near-duplicate documents: an exact Jaccard join over word n-grams.

Documents with equal sets are one class.  Of each class the lowest hashes of its set (a
sketch) are enough to say which others can be similar, and classes that share too few
of them with any other are settled at once.  The rest are first linked to the most typical
member around them, then joined by a token-group matrix: similar classes form groups, a
table of tokens by group shows which groups may hold members similar to a query class,
and only those are opened for it.  Within an open group, the union of its members' n-grams
bounds the overlap before single members are compared.  Every link is checked on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import documents, small, stored

WORDS = 5
SIMILARITY = 75  # per cent
SKETCH, SHARED = 32, 8
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of 64-bit numbers that spreads similar ones apart."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The distinct 5-word shingles of a text as sorted 64-bit hashes.  A shorter text is
    one shingle of all its words; a text without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # ASCII case and white space only
    if not words:
        return np.zeros(0, np.uint64)
    code = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(code))
    n = len(code) - width + 1
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total + scramble(code[k:k + n] + _MIX[k])* _MIX[k]
    return np.unique(scramble(total))


def each_text(build, schema: pa.Schema):
    """A mapInArrow function: ``build(doc_id, shingles)`` gives the row of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [build(d, shingles(t.as_py(), hashes)) for d, t in zip(part["doc_id"].to_pylist(), part["text"])]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            if len(hashes) > 1_000_000:
                hashes.clear()

    return run


def sketched(docs: DataFrame) -> DataFrame:
    """(doc_id, n, a, b, sketch): the size of each document's set, two sums that identify
    the set, and its lowest hashes."""
    def row(doc_id: int | None, s: np.ndarray) -> tuple:
        return doc_id, len(s), int(s.sum().view(np.int64)), int(scramble(s).sum().view(np.int64)), s[:SKETCH].view(np.int64)

    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("a", pa.int64()), ("b", pa.int64()),
                        ("sketch", pa.list_(pa.int64()))])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        each_text(row, schema), "doc_id long, n long, a long, b long, sketch array<long>")


def candidate_tokens(classes: DataFrame) -> DataFrame:
    """(token, id, typical): the rarest sketch hashes of every class that may be similar to
    another, and how many others hold the hashes of its sketch on average.

    Similar sets share at least ``SHARED`` hashes of their sketches (three in four at the
    threshold; that 32 drawn hashes show fewer than 8 is less likely than a clash of
    hashes).  So both hold a common one among all but the last ``SHARED`` - 1, in any
    common order; rarest first, it is seldom one that many other texts have.
    """
    tokens = classes.select("id", "n", F.size("sketch").alias("size"), F.explode("sketch").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    need = F.least(F.lit(SHARED), F.ceil(F.col("n") * SIMILARITY / 100)).cast("int")
    held = (tokens.join(counts, "token").groupBy("id", "size", need.alias("need"))
            .agg(F.array_sort(F.collect_list(F.struct("holders", "token"))).alias("held")))  # at most 32
    unique = F.col("size") - F.size("held")  # these come first and match nothing
    typical = F.aggregate("held", F.lit(0).cast("long"), lambda n, t: n + t["holders"]) / F.col("size")
    return (held.filter(F.size("held") >= F.col("need"))
            .select("id", typical.alias("typical"),
                    F.explode(F.slice("held", F.lit(1), F.col("size") - F.col("need") + 1 - unique)).alias("t"))
            .select("t.token", "id", "typical"))


def similar(shared, n, m):
    return 100 * shared >= SIMILARITY * (n + m - shared)


def with_centres(tokens: DataFrame) -> DataFrame:
    """(token, id, centre): each token's most typical holder as ``centre`` (typical, id).  Edited
    copies of one text differ less from it than from each other, so most have it as centre."""
    centres = tokens.groupBy("token").agg(F.max(F.struct("typical", "id")).alias("centre"))
    return tokens.join(centres, "token").select("token", "id", "centre")


def star_links(tokens: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (src, dst) of classes to the centres of their tokens."""
    pairs = tokens.select(F.least("id", "centre.id").alias("src"), F.greatest("id", "centre.id").alias("dst"))
    pairs = pairs.filter("src < dst").distinct()
    left = sets.select(F.col("id").alias("src"), F.col("set").alias("x"))
    right = sets.select(F.col("id").alias("dst"), F.col("set").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "src").join(right, "dst").filter(similar(shared, F.size("x"), F.size("y"))).select("src", "dst")


def open_group(key, members: pa.Table, queries: pa.Table) -> pa.Table:
    """Links of the queries that open a group: one to each other component of its members
    that a query belongs to."""
    links = []
    if members.num_rows and queries.num_rows:
        sets = members["set"].combine_chunks()
        flat, sizes = sets.flatten().to_numpy(), np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        ids, components = members["id"].to_numpy(), members["component"].to_numpy()
        for query, component, values in zip(queries["q_id"].to_pylist(), queries["q_component"].to_pylist(), queries["q_set"]):
            own = values.values.to_numpy()
            low, high = np.searchsorted(flat, own, "left"), np.searchsorted(flat, own, "right")
            if 100 * np.count_nonzero(high > low) < SIMILARITY * len(own):  # the union holds too little of it
                continue
            shared = np.bincount(np.concatenate([owner[a:b] for a, b in zip(low, high) if b > a]), minlength=len(sizes))
            found = np.flatnonzero(similar(shared, len(own), sizes) & (components != component))
            for at in found[np.unique(components[found], return_index=True)[1]]:
                links.append((query, int(ids[at])))
    return pa.table({"src": pa.array([x for x, _ in links], pa.int64()), "dst": pa.array([y for _, y in links], pa.int64())})


def group_links(tokens: DataFrame, components: DataFrame, sets: DataFrame, members: int = 1024,
                queries: int = 4096) -> DataFrame:
    """Links between classes that are still in different ``components`` (node, component).

    A class joins the group of its most typical centre, which its near copies share.  The matrix
    has each token once per group, however many members hold it.  A group is read in parts of
    about ``members`` at most.  A class opens the groups that share a token with it and have a member of
    a larger component (or one as large with a higher id): of two components only the smaller
    one asks.  A part that more than about ``queries`` classes open is read in several tasks.
    """
    chosen = tokens.groupBy("id").agg(F.max("centre").alias("centre"))
    around = chosen.groupBy("centre").agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / members))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    grouped = stored(chosen.join(around, "centre").join(components.join(sizes, "component"), F.col("id") == F.col("node")).select(
        "id", "component", F.struct("size", "component").alias("rank"), F.col("centre.id").alias("group"), part.alias("part")), "grouped")
    ranked = tokens.select("token", "id").join(grouped.select("id", "rank", "group"), "id")
    matrix = ranked.groupBy("token", "group").agg(F.max("rank").alias("highest"))
    opened = (ranked.select("token", "id", "rank").join(matrix, "token").filter(F.col("rank") < F.col("highest"))
              .select("id", "rank", "group").distinct())
    parts = grouped.groupBy("group", "part").agg(F.max("rank").alias("highest"))
    asked = stored(opened.join(parts, "group").filter(F.col("rank") < F.col("highest")).select("id", "group", "part"),
                   "group-queries")

    place = ["group", "part"]
    tasks = asked.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / queries).alias("tasks"))
    held = (grouped.join(tasks, place).join(sets, "id")
            .select(*place, F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"), "id", "component", "set"))
    asking = (asked.join(tasks, place).join(grouped.select("id", "component"), "id").join(sets, "id")
              .select(F.col("group").alias("q_group"), F.col("part").alias("q_part"), F.pmod(F.xxhash64("id"), F.col("tasks")).alias("q_task"),
                      F.col("id").alias("q_id"), F.col("component").alias("q_component"), F.col("set").alias("q_set")))
    return (held.groupBy(*place, "task").cogroup(asking.groupBy("q_group", "q_part", "q_task"))
            .applyInArrow(open_group, "src long, dst long"))


def duplicate_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document (doc_id, text).

    Two documents are linked when their sets of 5-word shingles have a Jaccard similarity of
    at least 0.75; component_id is the smallest doc_id that links lead to.  A text
    without words is linked with nothing.  Rows without a doc_id have no component.
    """
    rows = stored(sketched(docs), "sketches")
    keys = ["n", "a", "b"]
    classes = stored(rows.filter("n > 0 AND doc_id IS NOT NULL").groupBy(*keys).agg(
        F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "classes")
    tokens = stored(with_centres(stored(candidate_tokens(classes), "candidates")), "tokens")
    candidates = small(tokens.select("id").distinct())

    def row(doc_id: int | None, s: np.ndarray) -> tuple:
        return doc_id, s.view(np.int64)

    schema = pa.schema([("id", pa.int64()), ("set", pa.list_(pa.int64()))])
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(candidates, F.col("doc_id") == F.col("id"), "left_semi")
    sets = stored(texts.mapInArrow(each_text(row, schema), "id long, set array<long>").dropDuplicates(["id"]), "sets")

    stars = stored(star_links(tokens, sets), "star-links")
    near = stored(connected_components(stars, tokens.select(F.col("id").alias("node"))), "near")
    links = stars.unionAll(group_links(tokens, near, sets))
    found = connected_components(stored(links, "links"))
    known = classes.join(found, F.col("id") == F.col("node"), "left").select(
        *keys, F.coalesce("component", "id").alias("component"))
    return rows.join(known, keys, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document (smallest doc_id) of every component."""
    others = duplicate_components(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(small(stored(others, "duplicates")), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return duplicate_components(documents(spark, corpus_dir))
