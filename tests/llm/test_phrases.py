"""Collocations against plain counting, on random texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from seqflow.llm import phrases

DOCS = "doc_id long, text string, lang string, head string, last string, n long, a long"


def made_up_texts() -> list:
    rng = random.Random(11)
    words = ["New", "york", "city", "é", "of", "the", "12", "x" * 300, " ", "it's"]
    mark = lambda: rng.choice([" "] * 8 + ["  ", "\t", ", ", ".", "\n", " ; ", "\x0b"])
    texts = ["".join(rng.choice(words[:rng.randint(2, 10)]) + mark() for _ in range(rng.randint(0, 200))) for _ in range(40)]
    return [*texts, *["NEW YORK city"] * 15, None, "", " .,\n", "one"]


def plain_counts(texts: list) -> Counter:
    found = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return found


def plain_collocations(texts: list, most: int) -> list:
    counts = plain_counts(texts)
    often = {p: n for p, n in counts.items() if len(p) > 1 and n >= 10}
    inner = {q for p, n in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * n >= 50 * counts[q]}
    rows = []
    for phrase, a in often.items():
        if phrase not in inner:
            score, k = min((10 ** 6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
    return [(i, p.decode(), -a, left, right, counts[()], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]


def test_collocations_match_plain_counting(spark):
    texts = made_up_texts()
    rows = [(i, text, lang, "own", "own", 7, 7) for lang in ("en", None) for i, text in enumerate(texts)]
    found = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(5), most=30).collect()
    expected = plain_collocations(texts, 30)
    for lang in ("en", "und"):
        assert sorted(tuple(r)[1:] for r in found if r.lang == lang) == expected
    assert len(found) == 2 * len(expected) > 20


def test_products_beyond_64_bits(spark, monkeypatch):
    many = 4_000_000_019
    counts = [("en", "", 0, many), ("en", "a", 1, many), ("en", "b", 1, many - 7), ("en", "a b", 2, many - 11)]
    table = spark.createDataFrame(counts, "lang string, phrase string, words int, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: table)
    row = phrases.collocations(None).first()
    assert row.score == 10 ** 6 * (many - 11) ** 2 // (many * (many - 7))


def test_full_tries_give_up_sorted_runs(monkeypatch):
    monkeypatch.setattr(phrases, "BURST_ENTRIES", 8)
    monkeypatch.setattr(phrases, "MOST_ENTRIES", 100)
    monkeypatch.setattr(phrases, "PIECE_BYTES", 500)
    texts = made_up_texts()
    batch = pa.record_batch({"lang": ["en"] * len(texts), "text": texts})
    found, runs = Counter(), 0
    for run in phrases._counted(iter([batch, batch])):
        runs += 1
        for head, last, n in zip(*(run[c].to_pylist() for c in ("head", "last", "n")), strict=True):
            words = tuple(filter(None, head.split(" ")))
            found[words] += n
            if last:
                found[*words, last] += n
    assert runs > 10
    assert found == plain_counts(texts * 2)


def test_trie_keeps_tables_in_order():
    trie = phrases.PhraseTrie()
    rng = np.random.default_rng(3)
    total = Counter()
    for _ in range(5):
        some = np.unique(rng.integers(0, 1 << 62, 40_000).astype(np.uint64))
        trie.add(some, np.ones(len(some), np.int64))
        total.update(some.tolist())
    assert len(trie.tables) > 4 and all(s <= min(t) for s, t in zip(trie.starts, trie.tables, strict=True))
    kept, counts = trie.spill(0)
    assert dict(zip(kept.tolist(), counts.tolist(), strict=True)) == total and (np.diff(kept.astype(np.int64)) > 0).all()


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
