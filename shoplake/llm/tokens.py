"""Token ids of whole texts, with a cache of words.

A byte-level BPE vocabulary never joins characters across the start of a word, so a text
can be cut before each space and line end, and the ids of such a word are the same
wherever it stands.  Texts are cut and their words numbered by Arrow, each distinct word is
looked up once, and numpy puts the ids in a row.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# Longer runs of white space are one token but for their end, and texts may hold the mark of a cut.
_UNCUTTABLE = rf"{_SPACE}{{3}}|{_SPACE}{{2}}\z|\x00"
# A comma or full stop at the end of a word is a token of its own, unless other signs precede it.
_SIGNS = rf"[^\p{{L}}\p{{N}}][,.]({_SPACE}|\z)"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordCachedEncoder:
    """Ids of texts, equal to ``Tokenizer.encode(text, add_special_tokens=False).ids``."""

    def __init__(self, path: str, max_words: int = 1_200_000, joined: int = 200):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncuttable = "|".join([_UNCUTTABLE, *added])
        vocabulary = self.tokenizer.get_vocab()
        # In a byte-level vocabulary each character of a token stands for one byte.
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.bytes_of[i] = len(token)
        self.max_words, self.joined = max_words, joined
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, most of them many at a time: words that begin with
        white space and end without it keep their ids when written in a row."""
        plain = [w for w in words if w and w[0] in " \n" and not w[-1].isspace()]
        other = [w for w in words if not w or w[0] not in " \n" or w[-1].isspace()]
        ids = self._whole(other)
        sizes = [np.array([len(x) for x in ids], np.int64)]
        rows = [plain[i:i + self.joined] for i in range(0, len(plain), self.joined)]
        for row, found in zip(rows, self._whole(["".join(r) for r in rows])):
            ends = np.cumsum([len(w.encode()) for w in row])
            cuts = np.searchsorted(np.cumsum(self.bytes_of[found]), ends) + 1
            ids.append(found)
            sizes.append(np.diff(cuts, prepend=0))
        for word in other + plain:
            self.numbers[word] = len(self.numbers)
        self.ids = np.concatenate([self.ids, *ids])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes)))

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, how many each has)"""
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
        finer = pc.replace_substring(pc.replace_substring(marked, ",\0", "\0,\0"), ".\0", "\0.\0")
        marked = pc.if_else(pc.match_substring_regex(texts, _SIGNS), marked, finer)
        parts = pc.split_pattern(marked, "\0")
        words = parts.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.numbers) > self.max_words:
            self.forget()
        new = [w for w in distinct if w not in self.numbers]
        if new:
            self._learn(new)
        number = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        start, size = self.ends[number], self.ends[number + 1] - self.ends[number]
        after = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(start - after[:-1], size) + np.arange(after[-1])]
        return ids, np.diff(after[parts.offsets.to_numpy()])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, how many each has), the end id after each text.

        Ids are little-endian unsigned 32-bit integers.  A null text is empty.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.uncuttable).to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(texts), np.int64)
        ids, sizes[~whole] = self._by_words(texts.filter(pa.array(~whole)))
        others = self._whole(texts.filter(pa.array(whole)).to_pylist())
        sizes[whole] = [len(x) for x in others]
        ends = np.cumsum(sizes + 1)
        row = np.full(ends[-1] if len(ends) else 0, END_OF_DOCUMENT, "<u4")
        cut = np.ones(len(row), bool)
        cut[ends - 1] = False
        for at, found in zip(np.flatnonzero(whole), others):
            row[ends[at] - 1 - len(found):ends[at] - 1] = found
            cut[ends[at] - 1 - len(found):ends[at] - 1] = False
        row[cut] = ids
        return row, sizes + 1


_encoders: dict[str, WordCachedEncoder] = {}


def encoder(path: str) -> WordCachedEncoder:
    """This process's encoder for a vocabulary file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordCachedEncoder(path)
    return _encoders[path]


def encoded(path: str, batch: pa.RecordBatch, step: int = 256):
    """Yield (rows of the batch, ids in a row, their number per text) for a few texts at a time."""
    for at in range(0, batch.num_rows, step):
        part = batch.slice(at, step)
        yield part, *encoder(path).encode(part["text"])
