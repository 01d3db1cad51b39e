"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

A text is normalised, cut into pieces by the tokenizer's pattern, and each piece
is merged by itself: all mergeable pairs wait in a priority queue ordered by
merge rank and place, over a doubly linked list of symbols.  A pair whose
symbols have changed since it was queued is stale and skipped.  Words recur, so
each worker keeps the ids of the words it has met, up to a fixed number.
Decoding looks up the vocabulary string of each id and concatenates them.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tally.llm.text import map_batches

#: Words whose ids a worker keeps; at the limit it starts again.
KNOWN_WORDS = 1_000_000
_loaded: dict[str, BytePairEncoding] = {}


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class BytePairEncoding(dict):
    """Encoder and decoder of one vocabulary file; as a dict, the ids of words met so far.

    Supports files whose text is normalised by NFC, white-space folding and lower
    case, split by a pattern, and whose words end with a suffix.  Others raise.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError(f"{path}: its normalizer or pre-tokenizer is not supported")
        model = spec["model"]
        self.vocab = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {self.vocab[a] << 32 | self.vocab[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [self.vocab[a + b] for a, b in merges]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = byte_letters()
        self.inner = [self.vocab[c] for c in self.letters]
        self.last = [self.vocab[c + self.suffix] for c in self.letters]
        strings = [b" "] * (max([*self.vocab.values(), *self.special.values()]) + 1)
        for text, i in [*self.vocab.items(), *self.special.items()]:
            strings[i] = text.encode() + b" "
        self.string_bytes = np.frombuffer(b"".join(strings), np.uint8)
        self.string_size = np.array([len(x) for x in strings])
        self.string_start = np.cumsum(self.string_size) - self.string_size

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece, by merging the lowest rank first, leftmost among equals."""
        ids = [self.inner[b] for b in piece]
        ids[-1] = self.last[piece[-1]]
        n, rank_of, merged = len(ids), self.ranks.get, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [rank << 32 | i for i in range(n - 1)
                 if (rank := rank_of(ids[i] << 32 | ids[i + 1])) is not None]
        heapify(queue)
        while queue:
            top = heappop(queue)
            i = top & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j == n or rank_of(ids[i] << 32 | ids[j]) != top >> 32:
                continue
            new = ids[i] = merged[top >> 32]
            ids[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(new << 32 | ids[k])) is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(ids[h] << 32 | new)) is not None:
                heappush(queue, rank << 32 | h)
        return [x for x in ids if x >= 0]

    def __missing__(self, word: str) -> bytes:
        """Ids of a normalised stretch without spaces, as little-endian 32-bit integers."""
        if len(self) >= KNOWN_WORDS:
            self.clear()
        pieces = self.pattern.findall(word)
        if len(pieces) == 1:
            ids = np.array(self.merge(pieces[0].encode()), "<u4").tobytes()
        else:
            ids = b"".join([self[p] for p in pieces])
        self[word] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        else:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers, without added marks."""
        parts = self.special_pattern.split(text)
        return b"".join([int(self.special[p]).to_bytes(4, "little") if i % 2 else self._plain(p)
                         for i, p in enumerate(parts)])

    def decode(self, ids: bytes) -> bytes:
        """The vocabulary strings of the ids with a space between them, special tokens included, in UTF-8."""
        i = np.frombuffer(ids, "<u4")
        size = self.string_size[i]
        places = np.repeat(self.string_start[i] - np.cumsum(size) + size, size)
        places += np.arange(len(places))
        return self.string_bytes[places[:-1]].tobytes()


def load(path: str) -> BytePairEncoding:
    """The encoder of a file, one per worker process."""
    if path not in _loaded:
        _loaded[path] = BytePairEncoding(path)
    return _loaded[path]


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of ids and of the decoded text for every row of ``docs(doc_id, text)``.

    Null and empty texts have no tokens.  Repeated rows stay; further columns are
    ignored.  ``vocabulary`` is a path that every executor can open.
    """
    def make():
        bpe = load(vocabulary)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        return work
    return map_batches(docs.select("doc_id", "text"), make,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
