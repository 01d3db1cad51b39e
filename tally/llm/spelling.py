"""Spelling variants of the words of a corpus: words one letter apart, and the form each stands for.

1. *Words.*  Every task counts its words before any travel, so a frequent word is one row for each task.
2. *Cells.*  The words of one length are dealt into cells by a k-d tree over their letter counts.
   Its cuts come from a sample of at most about ``SAMPLE`` words, which decides how even the
   cells are and nothing else.  A word lives in one cell and visits each cell of its length or one
   letter more whose box is within reach of one edit.
3. *Pairs.*  Each cell searches a k-d tree of its own words and compares the letters of what it finds.
4. *Forms.*  A word's form is its most frequent near word, if that is at least twice as frequent.  Frequency
   doubles with each step, so following forms to the last takes few rounds, each twice as far as the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm import letter_tree
from tally.llm.hash_index import normalised
from tally.session import stored

#: Letters with A-Z in lower case.
WORD = "([a-zÀ-ÿ]+)"
#: Words of a cell, and words from which the cuts between cells are drawn.
CELL, SAMPLE = 20_000, 50_000


def word_counts(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word, n`` for the words of ``docs(text)`` with enough letters and occurrences."""
    words = docs.select(F.explode(F.regexp_extract_all(normalised(F.col("text")), F.lit(WORD), 1)).alias("word"))
    return (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _letters(words: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(-1, length)


def _by_length(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    lengths = pc.utf8_length(table.column("word"))
    for length in pc.unique(lengths).to_pylist():
        yield length, table.filter(pc.equal(lengths, length))


def cell_trees(words: DataFrame) -> dict[int, letter_tree.Node]:
    """For each length of word in the sample a tree whose leaves are the cells."""
    total = words.count()
    share = min(1.0, SAMPLE / max(1, total))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))).select("word").toArrow()
    trees = {}
    for length, own in _by_length(sample):
        width = letter_tree.width(length)
        counts = letter_tree.letter_counts(_letters(own.column("word"), length), width)
        whole = np.zeros((width, 1), np.uint64), np.full((width, 1), 2**64 - 1, np.uint64)
        trees[length] = letter_tree.Node(counts, np.arange(len(own)), max(1, int(CELL * share)), whole)
        for i, leaf in enumerate(trees[length].leaves()):
            leaf.members = i
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of ``words(word, n)`` that are one edit apart, once.

    An edit inserts, deletes or replaces one letter.  Words are distinct and Latin-1.
    """
    trees = cell_trees(words)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, own in _by_length(pa.Table.from_batches([batch])):
                letters = _letters(own.column("word"), length)
                for longer in (0, 1):
                    tree = trees.get(length + longer)
                    counts = letter_tree.letter_counts(letters, letter_tree.width(length + longer))
                    everyone = np.arange(len(own))
                    home = np.full(len(own), -1 if longer else 0)
                    if tree and not longer:
                        for leaf, which in tree.near(counts, everyone, 0):
                            home[which] = leaf.members
                    for cell, which in ([(leaf.members, w) for leaf, w in tree.near(counts, everyone)] if tree
                                        else [(0, everyone)]):
                        yield pa.record_batch({
                            "length": pa.array(np.full(len(which), length + longer, np.int32)),
                            "cell": pa.array(np.full(len(which), cell, np.int32)),
                            "lives": pa.array(home[which] == cell),
                            "word": own.column("word").take(pa.array(which)).combine_chunks(),
                            "n": own.column("n").take(pa.array(which)).combine_chunks()})

    def search(table: pa.Table) -> pa.Table:
        length = table.column("length")[0].as_py()
        members = table.filter(table.column("lives"))
        found = [members.slice(0, 0).select(["word", "n", "word", "n"])]
        if len(members):
            others = _letters(members.column("word"), length)
            for size, own in _by_length(table):
                letters = _letters(own.column("word"), size)
                i, j = letter_tree.near_pairs(letters, others)
                if size == length:  # each pair from the side with the earlier letter
                    once = letters[i].sum(1) < others[j].sum(1)
                    i, j = i[once], j[once]
                near = members.take(pa.array(j))
                own = own.take(pa.array(i))
                found.append(pa.table([own.column("word"), own.column("n"), near.column("word"), near.column("n")],
                                      ["word", "n", "near", "near_n"]))
        return pa.concat_tables([t.rename_columns(["word", "n", "near", "near_n"]) for t in found])

    return (words.select("word", "n").mapInArrow(visits, "length int, cell int, lives boolean, word string, n long")
            .groupBy("length", "cell").applyInArrow(search, "word string, n long, near string, near_n long"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms(word, form)``: the form at the end of the chain."""
    links = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``docs(text)``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case,
    of at least ``min_letters`` letters and ``min_count`` occurrences ``n``.  ``n_near`` is the
    number of words one edit apart, 0 if there are none.  ``form`` is the most frequent of them, the
    first in code-point order among equals, where its count ``form_n`` is at least twice ``n``, else
    null.  ``root`` is the last form reached by following forms, or the word itself.  Null
    and empty texts have no words, repeated rows count as often as they occur, an empty
    table gives an empty result, and further columns are ignored.
    """
    words = stored(word_counts(docs, min_letters, min_count), "word-counts")
    pairs = near_words(words)
    sides = F.array(F.struct("word", F.col("near_n").alias("form_n"), F.col("near").alias("form")),
                    F.struct(F.col("near").alias("word"), F.col("n").alias("form_n"), F.col("word").alias("form")))
    best = (pairs.select(F.inline(sides)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("form_n"), F.col("form"))).alias("best")))
    twice = -F.col("best.col1") >= 2 * F.col("n")
    near = stored(words.join(best, "word", "left").select(
        "word", F.when(twice, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(twice, -F.col("best.col1")).alias("form_n")), "near-words")
    return near.join(_last_forms(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
