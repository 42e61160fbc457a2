"""The text operators against brute-force versions, on small invented rows with
nulls, empty texts, repeated rows and columns of clashing names."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from seqflow.llm import (bpe, decontaminate, language, minhash, passages, range_coder, repeats, sanitise, sharding, suffixes,
                         text, token_files, vectors)
from seqflow.llm.components import connected_components

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, spans string, key long"


def made_up_texts() -> list:
    """Random words with a shared passage, copies, edits and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    shared = " ".join(word() for _ in range(50))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(20)]
    texts += [f"{word()} {shared} {word()}" for _ in range(5)] + [texts[3], texts[3], texts[4] + " end", "ha " * 90]
    near = " ".join(word() for _ in range(200)).split(" ")
    texts += [" ".join(near[:i] + [word()] + near[i + 1:]) for i in (3, 80, 150)]
    return [*texts, None, "", " \n ", "one two", "One TWO", "x" * 5000, "<|endoftext|> it's 12  \n\n ok"]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", 0, "own", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def smallest_reachable(nodes, links) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def structured_words() -> list[str]:
    """Two different words that polynomial hashes modulo a power of two can't tell apart."""
    word = "a"
    while len(word) < 1024:
        word += word.translate({97: "b", 98: "a"})
    return [word, word.translate({97: "b", 98: "a"})]


def test_structured_words_are_told_apart(spark):
    first, second = structured_words()
    same = " ".join(f"w{i}" for i in range(34))
    rows = [(0, first), (1, second), (2, f"{same} {first}"), (3, f"{same} {second}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    groups = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs).collect()}
    assert groups[0] != groups[1]
    assert {r.n_removed for r in passages.remove_repeated_passages(docs).collect()} == {0}
    shared = bpe.share_tokenizer(spark, FILE)
    ids = [r.ids for r in docs.select(bpe.encode(F.col("text"), shared).alias("ids")).collect()]
    library = Tokenizer.from_file(FILE)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode(t, add_special_tokens=False).ids for _, t in rows]


def test_bpe_matches_the_library_and_round_trips(spark, docs, texts):
    library = Tokenizer.from_file(FILE)
    shared = bpe.share_tokenizer(spark, FILE)
    rows = docs.select("doc_id", bpe.encode(F.col("text"), shared).alias("ids")).withColumn("back", bpe.decode(F.col("ids"), shared)).collect()
    for row in rows:
        want = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(want, add_special_tokens=False).ids
        assert row.back == want


@pytest.mark.parametrize("n", [0, 1, 63, 200, 5000])
@pytest.mark.parametrize("vocabulary", [1, 3, 50_000])
def test_range_coder_round_trips(n, vocabulary):
    ids = np.random.default_rng(n).integers(0, vocabulary, n)
    block = range_coder.compress(ids, vocabulary)
    assert (range_coder.decompress(block) == ids).all()
    with pytest.raises(ValueError):
        range_coder.decompress(block[:-4])


def test_range_coder_round_trips_long_repetitive_blocks():
    rng = np.random.default_rng(2)
    ids = np.concatenate([rng.integers(0, 50_000, 2_100_000), np.tile(rng.integers(0, 50_000, 700), 3_000)])
    assert (range_coder.decompress(range_coder.compress(ids, 50_000)) == ids).all()


def test_range_coder_finds_ids_by_their_frequency():
    rng = np.random.default_rng(5)
    model = range_coder._Model(3_000, 64)
    for weights in (np.ones(3_000), rng.integers(1, 9, 3_000), rng.pareto(0.3, 3_000).clip(1, 1 << 30)):
        model.counts, model.refresh = weights.astype(np.int64), 0
        model.predict()
        values = np.append(rng.integers(0, model.sum, 5_000), [0, model.sum - 1]).astype(np.int32)
        assert (model._find_by_frequency(values) == np.searchsorted(model.below, values, "right") - 1).all()


def test_token_files_spell_pieces_as_the_library_does():
    with open(FILE, encoding="utf-8") as file:
        encoder, _ = token_files._library_encoder(file.read())
    library, rng = Tokenizer.from_file(FILE), random.Random(3)
    # Characters of one to four bytes in UTF-8, made up for the test.
    odd = ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x3000, 0xD000), rng.randrange(0x1F300, 0x1F700)]))
                   for _ in range(rng.randint(0, 40))) for _ in range(300)]
    ids, bounds = encoder(odd)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t, add_special_tokens=False).ids for t in odd]


@pytest.mark.parametrize("block_ids", [token_files.BLOCK_IDS, 40])
def test_token_files_hold_documents_in_order(spark, docs, texts, scratch, block_ids):
    token_files.write_token_files(docs, f"{scratch}/tokens", bpe.share_tokenizer(spark, FILE), 2, block_ids=block_ids)
    longest = spark.read.parquet(f"{scratch}/tokens").agg(F.max(F.size("blocks"))).first()[0]
    assert (longest > 1) == (block_ids == 40)
    library, start = Tokenizer.from_file(FILE), 0
    for row in token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("key").collect():
        ids = np.array([*library.encode(texts[row.key] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_language_backs_off_to_endings(spark):
    english = ["the cat is walking in the garden", "singing and walking the dog"] * 3
    german = ["die katze ist in dem garten gegangen", "der hund und die zeitung"] * 3
    labelled = spark.createDataFrame([(t, "en") for t in english] + [(t, "de") for t in german] + [(None, "en"), ("x", None)], "text string, lang string")
    score = language.train(labelled).scorer()
    assert score("the dog")[0] == "en" and score("der garten")[0] == "de"
    assert score("talking")[0] == "en"
    assert score(None) == score("12 !") == score("½ ²") == (language.UNKNOWN, 0.0)


def test_language_is_learnt_despite_copies_and_few_texts(spark):
    english = [f"the cat number {'abcdefghij'[i % 10]} is walking in the garden with {'klmnopqrst'[i // 10]}" for i in range(100)]
    german = [f"die katze {'abcdefghij'[i % 10]} ist in dem garten mit {'klmnopqrst'[i // 10]} gegangen" for i in range(100)]
    rows = [(t, "en") for t in english] + [(t, "de") for t in german] + [("kissa istuu puutarhassa", "fi")]
    copies = [(t, "en") for t in english[:1] * 3000]
    model = language.train(spark.createDataFrame(rows + copies, "text string, lang string"), sample=50)
    score = model.scorer()
    assert model.languages == ["de", "en", "fi"]
    found = {t: score(t)[0] for t in ("the garden is walking", "die katze ist gegangen", "kissa puutarhassa", "with the cat", "mit dem garten")}
    assert list(found.values()) == ["en", "de", "fi", "en", "de"]


def test_near_duplicate_documents(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    assert len(links) >= 5
    for row in minhash.near_duplicates(docs).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), want[row.doc_id], want[row.doc_id] == row.doc_id)


def test_repeated_passages_lose_every_occurrence(docs, texts):
    words = {i: re.findall("[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(texts)}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for row in passages.remove_repeated_passages(docs).collect():
        own = words[row.doc_id]
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.text == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_repeated_strings_keep_the_first_occurrence(docs, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data, gone = (t or "").encode(), set()
        for j in range(len(data) - 99):
            gone |= set(range(j, j + 100)) if data[j:j + 100] in seen else set()
            seen.add(data[j:j + 100])
        want[i] = bytes(b for j, b in enumerate(data) if j not in gone)
    for row in suffixes.remove_repeated_strings(docs).collect():
        assert bytes(row.kept) == want[row.doc_id]


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 8))
    points = [*base, *(base[:6] + rng.normal(size=(6, 8)) * 0.1), *(base[:6] + rng.normal(size=(6, 8)) * 0.2), base[0] * 3, base[0]]
    rows = [(i, [float(x) for x in p], i % 2) for i, p in enumerate(points)]
    odd = [(90, None, 0), (91, [], 0), (92, [0.0] * 8, 0), (93, [float("nan")] * 8, 0), (94, [None] * 8, 0), (95, rows[0][1], None)]
    links = [(a, b) for a, x, k in rows for b, y, m in rows if a < b and k == m and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98]
    want, degree = smallest_reachable([r[0] for r in rows + odd], links), Counter(n for link in links for n in link)
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = vectors.near_duplicates(frame).collect()
    assert len(found) == len(rows + odd) and links
    for row in found:
        assert (row.n_links, row.component_id, row.kept) == (degree[row.vec_id], want[row.vec_id], want[row.vec_id] == row.vec_id)


def test_vectors_join_across_cells_and_skip_distant_ones(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    points = np.concatenate([c + rng.normal(size=(20, 16)) * rng.choice([0.05, 0.12, 0.3]) for c in centres] + [rng.normal(size=(100, 16))])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    label = np.where(np.arange(len(points)) % 7 == 0, "few", "many")
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(points), dtype=bool)
    want = smallest_reachable(range(len(points)), np.argwhere(near).tolist())
    frame = spark.createDataFrame([(i, p.tolist(), str(k)) for i, (p, k) in enumerate(zip(points, label))], "vec_id long, embedding array<double>, label string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(frame, cell_size=25).collect()}
    assert found == {i: (near[i].sum(), want[i]) for i in range(len(points))} and near.any()
    distinct = frame.selectExpr("vec_id AS rep", "label", "1L AS size", "16 AS dims", "embedding AS vector")
    cells = vectors._cells(distinct, 0.98, 25)
    assert cells.filter("home").count() == len(points)
    n_cells = cells.select("label", "cell").distinct().count()
    assert n_cells > 10 and cells.count() < len(points) * n_cells / 4


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "a long, b long")
    assert {r.component for r in connected_components(chain).filter("node < 50").collect()} == {0}


def test_benchmark_questions_with_other_values(spark):
    item = "If Anna drives 120 km in 2 hours and then stops, how far does Anna get in the next 3 hours on that road?"
    other = item.replace("Anna", "Boris").replace("120 km", "90 miles").replace("2", "4").replace("3", "7")
    mixed = item.replace("does Anna", "does Boris")  # one name of two changed, after many words that were not
    chance = other.replace("does Boris", "does Carla")  # two people where the question has one, and no window word for word
    rows = [(1, f"Look here. {item} So it goes."), (2, other), (3, mixed), (4, "nothing of the kind is found in this text at all"), (5, None), (6, ""), (7, chance)]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found.collect()} == {(1, 9, True), (2, 9, False), (3, 9, True)}


def test_benchmark_questions_whose_names_begin_sentences(spark):
    item = "Tom has 3 cats. Tom buys 4 cats. How many cats has Tom now?"
    rows = [(1, "Anna has 5 cats. Anna buys 9 cats. How many cats has Anna now?"), (2, "Well: " + item),
            (3, "Anna has 5 cats. Boris buys 9 cats. Where are all of them today?"), (4, "The shop has 3 cats and sells them to Tom.")]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {(r.doc_id, r.verbatim) for r in found.collect()} == {(1, False), (2, True)}


def test_benchmark_questions_in_other_letter_case(spark):
    item = "A farmer has twelve brown hens that lay two eggs each, so how many eggs does Maria collect there?"
    rows = [(1, f"Seen here: {item.title()} Well."), (2, f"so it goes {item.upper()}"), (3, item.lower())]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {(r.doc_id, r.verbatim) for r in found.collect()} == {(1, True), (2, True), (3, True)}


def test_short_benchmark_questions_inside_documents(spark):
    items = [(1, "Who was Ada Lovelace?"), (2, "Why is the sky blue?"), (3, "?")]
    rows = [(1, "In the quiz they asked: who was Ada Lovelace? Nobody knew it then."), (2, "Tell me now, children, why is the SKY blue"),
            (3, "He asked who was Eva Lovelace, and why the sky is blue today."), (4, "Why is the sky blue?"), (5, "why is")]
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found.collect()} == {(1, 1, True), (2, 2, True), (4, 2, True)}


def test_personal_data_and_the_terms_that_reveal_it(spark):
    # All names, addresses and numbers are made up for the test.
    rows = [(i, f"note {'abcde'[i] * 5} from zanzibarov reached me@host.example today") for i in range(5)]
    rows += [(10, "é 10.0.0.256 and 10.0.0.1, +1 (555) 010-9999x a@b.c_d@e.f"), (11, "4111 1111 1111 1111 4111 1111 1111 1112"), (12, None), (13, ""), (14, "today a note from me")]
    found = sanitise.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.withColumn("clean", sanitise.redact(F.col("text"), F.col("spans"))).collect()}
    assert "<email>" in rows[0].clean and "zanzibarov" not in rows[0].clean and "aaaaa" in rows[0].clean
    assert [(s.kind, s.value) for s in rows[10].spans] == [("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999"), ("email", "a@b.c"), ("email", "_d@e.f")]
    assert all(rows[10].text[s.start:s.end] == s.value for s in rows[10].spans)
    assert not rows[11].spans  # one run of 32 digits
    assert rows[12].clean is None and rows[13].clean == ""


def test_short_and_distant_names_reveal_their_owner(spark):
    # The name and the address are made up for the test.
    filler = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    rows = [(i, f"Lee {filler(i)} wrote from q@host.example") for i in range(4)] + [(9 + i, "they wrote from home") for i in range(9)]
    found = sanitise.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = {r.doc_id: r.clean for r in found.select("doc_id", sanitise.redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert all(clean[i] == f" {filler(i)} wrote from <email>" for i in range(4)) and clean[9] == "they wrote from home"


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(7)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 6)
    assert moved < 0.25 * len(before)
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    for operator in (minhash.near_duplicates, passages.remove_repeated_passages, suffixes.remove_repeated_strings, sanitise.find_personal_data):
        assert operator(none).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "a question that nobody asks in any of these texts")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch)
        assert rows.columns == docs.columns
    out = corpus_pipeline.run(spark, scratch)
    ids = {r.doc_id for r in out.collect()}
    assert 0 < len(ids) < docs.count() and 3 in ids and 25 not in ids


def test_pipeline_stages_with_clashing_columns_and_no_ids(spark, scratch):
    # The names and the address are made up for the test.
    item = "how many brown hens does the farmer need to fill all of his twelve boxes with eggs"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [f"Lee wrote a letter number {i} from q@host.example" for i in range(4)] + [f"they wrote again {i} from home" for i in range(9)]
    rows = [(i, t, "en", 0, "r", "g", "p", "f", "w", "n") for i, t in enumerate(texts)]
    rows += [(None, f"Asked: {item}", *rows[0][2:]), (None, "a clean text without any id", *rows[0][2:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, remove string, generalise string, print string, found string, row string, name string")
    found = sanitise.find_personal_data(docs)
    assert found.columns == [*docs.columns, "spans"] and found.filter("remove = 'r' AND exists(spans, s -> s.kind = 'remove')").count() == 4
    stages = dict(corpus_pipeline.STAGES)
    left = stages["benchmark"](spark, docs, scratch)
    assert left.columns == docs.columns and left.count() == len(rows) - 1 and left.filter("doc_id IS NULL").first().text.startswith("a clean")
    for name in ("language", "personal data"):
        kept = stages[name](spark, docs, scratch)
        assert kept.columns == docs.columns and {tuple(r)[4:] for r in kept.collect()} == {rows[0][4:]}


def test_text_pieces_cover_all_rows():
    import pyarrow as pa
    column = pa.array(["ab c", None, "", " d", "e"] * 10)
    assert sum(p.n_texts for p in text.pieces(column, 7)) == 50


def test_stretches_are_cut_once(spark):
    found = spark.sparkContext.accumulator(0)
    # core, whole and place of made-up stretches: a pair of copies, two kinds that share a core, a single one.
    places = [(1, 0, 0, 5, 2, 7, 70), (2, 0, 9, 5, 2, 7, 70), (3, 0, 4, 6, 2, 8, 71), (4, 0, 4, 6, 2, 9, 71), (5, 0, 1, 1, 0, 10, 72)]

    def seen(batches):
        for batch in batches:
            found.add(len(batch))
            yield batch

    stretches = spark.createDataFrame(places, repeats.STRETCHES).mapInArrow(seen, repeats.STRETCHES)
    settled = repeats.settle(stretches, keep_first=True)
    assert [tuple(r) for r in settled.repeated.collect()] == [(2, 0, 9, 5)]
    assert sorted(tuple(r)[:2] for r in settled.open.collect()) == [(71, 3), (71, 4)]
    assert found.value == len(places)
