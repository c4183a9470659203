"""Groups spelling variants: words that differ by one letter, found by numbered trie nodes.

Every beginning of a word is a node of a trie, every ending a node of the trie of reversed
words. A word without one letter is then a pair of integers, the node before the gap and the
node after it. Two words that differ in one letter share such a pair, and a word with a letter
more shares one with the shorter word cut at that place, so near words meet by equal integers
and need no comparison.

Nodes are numbered in sorted order, each range of words by itself. Only the first word of a
range can share nodes with the range before; these are matched up from two words a range.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import text_slices
from cohortlens.session import checkpoint

LETTERS = re.compile("[a-zÀ-ÿ]+")  # of a text whose A-Z are lower case
_PART = 40  # bits of a node's number within its range of words


def count_words(documents: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: the runs of Latin letters in all texts, A-Z in lower case, and how often each occurs."""
    def count(batches):
        for _, text in text_slices(batches):
            seen = Counter()
            for line in pc.ascii_lower(text):
                seen.update(map(re.Match.group, LETTERS.finditer(line.as_py())))
            words = [w for w in seen if len(w) >= min_letters]
            yield pa.RecordBatch.from_pydict(
                {"word": pa.array(words, pa.string()), "n": pa.array([seen[w] for w in words], pa.int64())})

    return documents.select("text").mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def trie_nodes(words: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: the trie nodes on the path of the distinct strings ``key``, from the root on.

    Equal beginnings have equal numbers, and the last nodes are in the order of the strings.
    """
    def number(batches):
        part = TaskContext.get().partitionId()
        before, path, free, held = "", [], part << _PART, None
        for batch in batches:
            paths = []
            for word in batch.column(key).to_pylist():
                # the root comes with the first word
                path = path[:len(commonprefix([before, word])) + 1]
                new = len(word) + 1 - len(path)
                path = path + list(range(free, free + new))
                free += new
                before = word
                paths.append(path)
            if not paths:
                continue
            first = held is None
            if held:
                yield held[0]
            edge = [False] * len(paths)
            edge[0] = first
            rows = lambda edge: pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(paths, pa.list_(pa.int64())), pa.array([part] * len(edge), pa.int64()),
                 pa.array(edge)], [*batch.schema.names, name, "_part", "_edge"])
            held = rows(edge), rows(edge[:-1] + [True])
        if held:
            yield held[1]

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    ranges = words.sparkSession.sparkContext.defaultParallelism
    numbered = checkpoint(
        words.repartitionByRange(ranges, key).sortWithinPartitions(key)
        .mapInArrow(number, f"{schema}, {name} array<long>, _part long, _edge boolean"), "trie")
    # the first and the last word of each range, in order
    edges = numbered.where("_edge").select("_part", key, name).orderBy("_part", key).collect()
    shared, last_word, last_path = [], "", []
    for part, rows in groupby(edges, lambda r: r["_part"]):
        rows = list(rows)
        known = last_path[:len(commonprefix([last_word, rows[0][key]])) + 1]
        shared.append((part, known))
        # the first word's nodes are the lowest numbers of its range
        last_path = [known[k - (part << _PART)] if k - (part << _PART) < len(known) else k
                     for k in rows[-1][name]]
        last_word = rows[-1][key]
    known = words.sparkSession.createDataFrame(shared, "_part long, _known array<long>")
    place = lambda k: k - F.shiftleft("_part", _PART)
    return numbered.join(F.broadcast(known), "_part").withColumn(name, F.transform(name, lambda k: F.when(
        place(k) < F.size("_known"), F.get("_known", place(k).cast("int"))).otherwise(k))) \
        .drop("_part", "_edge", "_known")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, id, n_near, near``: for distinct words, how many others are one letter away.

    ``near`` holds ``n`` and ``id`` of the most frequent of them, ties to the first in order.
    """
    paths = trie_nodes(words.select("word", "n", F.reverse("word").alias("_back")), "word", "_heads")
    paths = checkpoint(trie_nodes(paths, "_back", "_tails").drop("_back")
                       .withColumn("id", F.element_at("_heads", -1)), "paths")
    size = F.char_length("word")
    # gap: without the letter at i. Of equal letters in a row, only the last gap meets shorter words
    gaps = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        F.get("_heads", i).alias("head"), F.get("_tails", size - 1 - i).alias("tail"),
        F.when(F.get("_heads", i + 1).isNull() | (F.substring("word", i + 1, F.lit(1)) !=
                                                  F.substring("word", i + 2, F.lit(1))), 2)
        .otherwise(1).alias("kind")))
    cuts = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.get("_heads", i).alias("head"), F.get("_tails", size - i).alias("tail"), F.lit(0).alias("kind")))
    # a pair has at most one whole word, and one with a gap for each letter there is
    meet = paths.select("id", "n", F.inline(F.concat(gaps, cuts))).groupBy("head", "tail") \
        .agg(F.collect_list(F.struct("n", "id", "kind")).alias("all")).where(F.size("all") > 1)
    others = lambda m: F.filter("all", lambda o: (o["id"] != m["id"]) & (
        ((o["kind"] > 0) & (m["kind"] > 0)) | (o["kind"] + m["kind"] == 2)))
    found = meet.select(F.inline(F.transform("all", lambda m: F.struct(
        m["id"].alias("id"), F.size(others(m)).alias("_more"),
        F.array_max(F.transform(others(m), lambda o: F.struct(o["n"].alias("n"), (-o["id"]).alias("id"))))
        .alias("_best")))))
    best = found.groupBy("id").agg(F.sum("_more").alias("n_near"), F.max("_best").alias("_best"))
    return paths.select("word", "n", "id").join(best, "id", "left").select(
        "word", "n", "id", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("_best").isNotNull(), F.struct(F.col("_best.n").alias("n"), (-F.col("_best.id")).alias("id")))
        .alias("near"))


def spelling_variants(documents: DataFrame, min_letters: int = 5, min_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: every frequent word and the spelling it likely stands for.

    ``form`` is the most frequent word one letter away, if it is at least ``ratio`` times as
    frequent; ``root`` is where following forms ends. NULL and empty texts hold no words; repeated
    rows count each time. Only ``text`` is read.
    """
    words = checkpoint(near_words(count_words(documents, min_letters, min_count)).withColumn(
        "near", F.when(F.col("near.n") >= ratio * F.col("n"), F.col("near"))), "near")
    # a form is at least twice as frequent, so paths are short, and each round halves them
    roots = words.select("id", F.coalesce("near.id", "id").alias("root"))
    while True:
        above = roots.select(F.col("id").alias("root"), F.col("root").alias("_above"))
        step = checkpoint(roots.join(above, "root").select(
            "id", F.col("_above").alias("root"), (F.col("_above") != F.col("root")).alias("moved")), "roots")
        roots = step.select("id", "root")
        if step.where("moved").isEmpty():
            break
    name = lambda node, column: words.select(F.col("id").alias(node), F.col("word").alias(column))
    return words.withColumn("_form", F.col("near.id")).join(roots, "id") \
        .join(name("_form", "form"), "_form", "left") \
        .withColumnRenamed("root", "_root").join(name("_root", "root"), "_root") \
        .select("word", "form", "root", "n", "n_near", F.col("near.n").alias("form_n"))
