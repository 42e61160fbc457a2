"""Mixes of small sources that the test makes up."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seqflow.llm import mixing

DOCS = "doc_id long, text string, source string, bin long, size string, weight int, target int"


def weigh(sources):
    return sources.withColumn("weight", F.when(F.col("source") == "b", 3).otherwise(1))


def reshared(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets by handing on, again and again, what the full sources can't take."""
    left, targets, open_ = share * sum(sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while open_ and left > 1e-9:
        total = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += left * weights[s] / total
        left = 0
        for s in [s for s in open_ if targets[s] >= most * sizes[s]]:
            left += targets[s] - most * sizes[s]
            targets[s] = most * sizes[s]
            open_.remove(s)
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "a", "b", "c", "é", None]), 1, "own", 9, 9) for i in range(1500)]
    return rows + [rows[0], rows[0], (None, "x y", "a", 1, "own", 9, 9), (None, None, "c", 1, "own", 9, 9), (9001, "", "empty", 1, "own", 9, 9)]


def test_targets_are_met_and_reruns_agree(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(docs.repartition(7), weigh).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(2), weigh).collect()))
    assert len(found) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in found:
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
    targets = reshared(sizes, {s: 3 if s == "b" else 1 for s in sizes}, 1.5, 2.0)
    for row in found:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    # Full passes come first: where more than one is due, every document is taken once.
    assert all(row.taken >= row.size for row in found if row.target >= row.source_size)


def test_better_documents_come_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("a").alias("source"))
    good = docs.filter("doc_id % 2 = 0").select("doc_id", F.lit(4.0).alias("quality"))
    found = mixing.mix(docs, weigh, good, share=0.25).filter("taken > 0")
    assert found.filter("doc_id % 2 = 0").count() > 3 * found.filter("doc_id % 2 = 1").count()


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], DOCS), weigh).count() == 0
