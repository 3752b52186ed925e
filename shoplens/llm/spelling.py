"""Spelling variants: words that differ from a much more frequent one by a single letter.

All words form two tries, one read forwards and one backwards, whose nodes are
numbered. A word with one position skipped is then a pair of integers: the node
of what stands before it and the node of what stands after it. Two words differ
by one replaced letter exactly when such pairs agree, and by one inserted letter
exactly when one word's pair with a skipped letter equals the other's pair with
nothing skipped. No word is compared with another.

The words that share a pair differ in one letter only, so there are never more of
them than the alphabet has letters, whatever the size of the vocabulary.

The tries are numbered in parallel: sorted words are cut into parts at sampled
bounds. Only a prefix of a bound can occur in two parts; these few prefixes are
numbered beforehand.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm import tables

PART_WORDS = 50_000
SAMPLE_WORDS = 10_000
BOUND_LETTERS = 40


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5, letters: str = "A-Za-zÀ-ÿ", text_column: str = "text") -> DataFrame:
    """``(word, n)`` for maximal runs of ``letters``, A-Z lower-cased, that are long and frequent enough.

    Null texts have no words. Other columns are ignored.
    """
    low = F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(low, F.lit(f"[{letters}]{{{shortest},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def number_nodes(texts: list[str], shared: dict[str, int], base: int) -> Iterator[list[int]]:
    """For each of the sorted ``texts``, the numbers of the trie nodes on its path, the root first.

    ``shared`` holds the numbers of prefixes that other parts may have too; new
    nodes are numbered from ``base`` on.
    """
    path, before, following = [shared[""]], "", base
    for text in texts:
        common, most = 0, min(len(before), len(text))
        while common < most and before[common] == text[common]:
            common += 1
        path = path[: common + 1]
        for k in range(common, len(text)):
            node = shared.get(text[: k + 1]) if path[-1] < len(shared) else None
            if node is None:
                node, following = following, following + 1
            path.append(node)
        yield path
        before = text


def _trie_paths(words: DataFrame) -> DataFrame:
    """``(id, n, ahead, behind, word)``: each word's nodes in both tries; ids follow the order of the words."""
    spark = words.sparkSession
    parts = -(-words.count() // PART_WORDS) or 1
    sample = [r.word for r in words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).collect()]
    tries = []
    for side in (1, -1):
        texts = sorted({w[::side][:BOUND_LETTERS] for w in sample})
        bounds = sorted({texts[k * len(texts) // parts] for k in range(1, parts)}) if texts else []
        prefixes = sorted({b[:k] for b in bounds for k in range(len(b) + 1)} | {""})
        tries.append((bounds, {p: k for k, p in enumerate(prefixes)}))
    tries = spark.sparkContext.broadcast(tries)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for side, (bounds, _) in enumerate(tries.value):
                part = [2 * bisect_right(bounds, w[::-1] if side else w) + side for w in batch["word"]]
                yield batch.assign(part=part)

    def number(part: pd.DataFrame) -> pd.DataFrame:
        bucket, side = divmod(int(part["part"].iloc[0]), 2)
        texts = [w[::-1] for w in part["word"]] if side else part["word"].tolist()
        order = sorted(range(len(texts)), key=texts.__getitem__)
        shared, base = tries.value[side][1], (bucket + 1) << 40
        part = part.iloc[order].reset_index(drop=True)
        nodes = pd.Series(list(number_nodes([texts[k] for k in order], shared, base)), dtype=object)
        return part.assign(side=side, id=base + np.arange(len(part)), nodes=nodes)[["word", "n", "side", "id", "nodes"]]

    dealt = words.mapInPandas(deal, "word string, n long, part int").groupBy("part")
    paths = dealt.applyInPandas(number, "word string, n long, side int, id long, nodes array<bigint>")
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    return paths.groupBy("word").agg(of(0, "id").alias("id"), F.max("n").alias("n"), of(0, "nodes").alias("ahead"), of(1, "nodes").alias("behind"))


def _node_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each word's node pairs around every skipped letter, and around every gap between letters.

    Of equal neighbouring letters, only the first is ``free`` to be an inserted
    one, so that each insertion is found once.
    """
    for batch in batches:
        found, size = [], 0
        for row in batch.itertuples():
            ahead, behind = np.asarray(row.ahead), np.asarray(row.behind)[::-1]
            letters = np.frombuffer(row.word.encode("utf-32-le"), np.uint32)
            left, right = np.concatenate([ahead[:-1], ahead]), np.concatenate([behind[1:], behind])
            skips = np.arange(len(left)) < len(letters)
            free = np.concatenate([[True], letters[1:] != letters[:-1], np.zeros(len(ahead), bool)])
            found.append((left, right, np.full(len(left), row.id), np.full(len(left), row.n), skips, free))
            size += len(left)
            if size > 100_000:
                yield _table(found)
                found, size = [], 0
        if found:
            yield _table(found)


def _table(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(["ahead", "behind", "id", "n", "skips", "free"], map(np.concatenate, zip(*found, strict=True)), strict=True)))


def near_words(words: DataFrame) -> DataFrame:
    """For words ``(word, n)``, those that differ from another by one inserted, deleted or replaced letter.

    Returns ``id``, ``n_near`` (how many others there are), and the most frequent
    of them as ``near_n`` and ``near_id``, ties to the first in code-point order;
    ``words`` needs the columns of :func:`_trie_paths`.
    """
    pairs = words.mapInPandas(_node_pairs, "ahead long, behind long, id long, n long, skips boolean, free boolean")
    same = Window.partitionBy("ahead", "behind")
    rank = F.struct((-F.col("n")).alias("n"), "id")
    best = lambda condition: F.min(F.when(condition, rank)).over(same)
    pairs = pairs.withColumn("most", best(F.col("skips"))).withColumn("next", best(F.col("skips") & (F.col("id") != F.col("most.id"))))
    pairs = pairs.withColumn("whole", best(~F.col("skips"))).withColumn("longer", best(F.col("free")))
    count = lambda condition: F.count_if(condition).over(same)
    replaced, whole, longer = count(F.col("skips")) - 1, count(~F.col("skips")), count(F.col("free"))
    other = F.when(F.col("id") == F.col("most.id"), F.col("next")).otherwise(F.col("most"))
    found = pairs.select(
        "id",
        F.when(F.col("skips"), replaced + F.when(F.col("free"), whole).otherwise(0)).otherwise(longer).alias("found"),
        F.when(F.col("skips"), F.least(other, F.when(F.col("free"), F.col("whole")))).otherwise(F.col("longer")).alias("best"),
    ).where("found > 0")
    found = found.groupBy("id").agg(F.sum("found").alias("n_near"), F.min("best").alias("best"))
    return found.select("id", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.id").alias("near_id"))


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Lead each of the distinct words ``(word, n)`` to its likely spelling.

    A word's ``form`` is its most frequent near word (see :func:`near_words`), if
    that is at least ``ratio`` times as frequent, else null; ``form_n`` is that
    word's ``n``. ``root`` follows forms to the last. ``n_near`` counts near words.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    paths = tables.store(_trie_paths(words), "paths")
    names = paths.select("id", "word", "n")
    near = tables.store(near_words(paths), "near")
    forms = names.join(near, "id", "left").withColumn("form_id", F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near_id")))
    forms = tables.store(forms, "forms")

    # Each step multiplies the frequency, which bounds the way to the root; every round doubles the step.
    most = names.agg(F.max("n")).first()[0] or 1
    steps = forms.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1))):
        onward = steps.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        steps = tables.store(steps.join(onward, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id")), "steps")

    name = lambda key, column: names.select(F.col("id").alias(key), F.col("word").alias(column))
    forms = forms.join(steps, "id", "left").join(name("form_id", "form"), "form_id", "left").join(name("root_id", "root"), "root_id", "left")
    near_n = F.when(F.col("form_id").isNotNull(), F.col("near_n"))
    return forms.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), near_n.alias("form_n"))


def document_forms(docs: DataFrame) -> DataFrame:
    """Spelling variants among the frequent words of all texts."""
    return spelling_forms(tables.store(count_words(docs), "words"))
