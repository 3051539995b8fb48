"""Benchmark decontamination: word n-grams as seeds, then local alignment.

Every three-word run of a test item is a seed that joins passages to the item, so an
edited copy needs to keep only one of them.  Smith-Waterman alignment over words scores
each passage that holds enough of the item's words to reach the wanted similarity.  The
index over the test items is built in blocks of bounded size, whatever their number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents

SEED_WORDS = 3
MIN_SIMILARITY = 0.5
ITEMS_PER_BLOCK = 20_000
LEAKS = "array<struct<item_id: long, similarity: double, first_word: int, last_word: int>>"
_WORD = re.compile(r"[^\W_]+")


class ItemIndex:
    """Test items as word numbers (from 1; 0 is any word that no item has) and their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.ids = [i for i, _ in items]
        self.words = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1)
                                for w in _WORD.findall(text.lower())], np.int64) for _, text in items]
        self.base = len(self.numbers) + 1
        places = [(code, item, at) for item, w in enumerate(self.words)
                  for at, code in enumerate(self.codes(w).tolist())]
        table = np.array(sorted(places), np.int64).reshape(-1, 3)
        self.seeds, self.first = np.unique(table[:, 0], return_index=True)
        self.last = np.append(self.first[1:], len(table))
        self.item, self.at = table[:, 1], table[:, 2]

    def codes(self, words: np.ndarray) -> np.ndarray:
        """A number for each run of three words; -1 where a word is unknown."""
        n = max(len(words) - SEED_WORDS + 1, 0)
        parts = [words[k:k + n] for k in range(SEED_WORDS)]
        code = (parts[0] * self.base + parts[1]) * self.base + parts[2]
        return np.where((parts[0] > 0) & (parts[1] > 0) & (parts[2] > 0), code, -1)

    def read(self, text: str | None) -> np.ndarray:
        get = self.numbers.get
        return np.array([get(w, 0) for w in _WORD.findall((text or "").lower())], np.int64)

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions, seed numbers) of the seeds in a text."""
        code = self.codes(words)
        at = np.flatnonzero(code >= 0)
        if not len(at) or not len(self.seeds):
            return at[:0], at[:0]
        seed = np.minimum(np.searchsorted(self.seeds, code[at]), len(self.seeds) - 1)
        found = self.seeds[seed] == code[at]
        return at[found], seed[found]

    def leaks(self, text: str | None, min_similarity: float) -> list[tuple[int, float, int, int]]:
        """The items that a text copies, each with its best passage."""
        words = self.read(text)
        positions, seeds = self.hits(words)
        starts: dict[int, set[int]] = {}
        for position, seed in zip(positions.tolist(), seeds.tolist()):
            for row in range(self.first[seed], self.last[seed]):
                starts.setdefault(int(self.item[row]), set()).add(position - int(self.at[row]))
        found = []
        for item, begins in sorted(starts.items()):
            query, best, passage = self.words[item], (0.0, 0, 0), None
            pad, ordered = len(query), sorted(begins)  # so many words can be inserted at a score of a half
            for i, begin in enumerate(ordered):
                low = passage[0] if passage else max(begin - pad, 0)
                passage = (low, begin + len(query) + pad)
                if i + 1 == len(ordered) or ordered[i + 1] - pad > passage[1] - len(query) // 2 \
                        or passage[1] - low > 8 * len(query):
                    near, passage = words[low:passage[1]], None
                    if np.isin(query, near).sum() < min_similarity * len(query):
                        continue  # a score is at most the number of shared words
                    score, first, last = align(query, near)
                    best = max(best, (score / len(query), low + first, low + last))
            if best[0] >= min_similarity:
                found.append((self.ids[item], *best))
        return found


def align(query: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman over words: the best score and the passage's first and last word
    in it.  A match counts 1, a mismatch or a gap -0.5."""
    n, columns = len(passage), np.arange(len(passage) + 1)
    row, begin, best = np.zeros(n + 1), columns.copy(), (0.0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, 1.0, -0.5)
        above = row[1:] - 0.5
        step = np.maximum(np.maximum(diagonal, above), 0)
        origin = np.where(step == 0, columns[1:], np.where(diagonal >= above, begin[:-1], begin[1:]))
        # A gap in the passage costs the same per word: a running maximum finds the best start.
        lifted = np.append(0, step) + 0.5 * columns
        running = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == running, columns, 0))
        row = running - 0.5 * columns
        begin = np.append(0, origin)[source]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (float(row[end]), int(begin[end]), end - 1)
    return best


def item_indexes(items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK) -> Iterator[ItemIndex]:
    """Indexes over all test items (item_id, text), each over a bounded block of them.
    Items of fewer than three words hold no seed: they cannot be told from chance."""
    usable = items.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = -(-usable.count() // items_per_block)
    for block in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        yield ItemIndex(sorted((r["item_id"], r["text"]) for r in rows))


def leak_finder(index: ItemIndex, min_similarity: float = MIN_SIMILARITY):
    """A column function: the test items that a text copies."""
    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("item_id", "similarity", "first_word", "last_word"), x))
                           for x in index.leaks(t, min_similarity)] for t in texts], dtype=object)

    return find.asNondeterministic()  # so that a filter on the leaks does not run it again


def leaks(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, last_word) for every test item that a
    document copies.  Similarity is the alignment's score as a share of a full match."""
    found = None
    for index in item_indexes(items):
        part = docs.select("doc_id", F.explode(leak_finder(index, min_similarity)("text")).alias("leak"))
        part = part.select("doc_id", "leak.*")
        found = part if found is None else found.unionAll(part)
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, similarity double, first_word int, last_word int")
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that copy a test item."""
    for index in item_indexes(items):
        docs = docs.filter(F.size(leak_finder(index)("text")) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Documents of the corpus that copy items of the benchmark beside it."""
    return leaks(documents(spark, corpus_dir).select("doc_id", "text"),
                 spark.read.parquet(f"{corpus_dir}/benchmark.parquet"))
