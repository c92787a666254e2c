"""The corpus operators against brute-force versions, on small made-up rows that include odd ones."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from surveycal.llm import bpe, decontamination, embeddings, language, near_duplicates, personal_data, quality, repeated_passages, repeated_runs, toxicity
from surveycal.llm.reports import tokenizer_path

WORDS = "the of and quick brown fox jumps over lazy dog stone river light".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


PASSAGE = prose(99, 60)
# Null and empty texts, a null id, repeated rows, copies, and a column whose name an operator uses itself.
TEXTS = [
    (1, prose(1, 80)),
    (2, prose(2, 50) + " " + PASSAGE),
    (3, PASSAGE + "  " + prose(3, 40)),
    (4, prose(1, 80)),
    (5, prose(1, 80) + " end"),
    (6, None),
    (7, ""),
    (8, " \n\t"),
    (None, prose(8, 30)),
    (9, prose(9, 20)),
    (9, prose(9, 20)),
    (10, "short one"),
]
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 1) for row in TEXTS], SCHEMA + ", key int").coalesce(2)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_the_encoder_keeps_no_more_than_its_limit():
    codec = bpe.BpeCodec(bpe.read_tokenizer(tokenizer_path()))
    for cache in (codec.words, codec.after_space, codec.at_start):
        cache.limit = 100_000
    whole = Tokenizer.from_file(tokenizer_path())
    most = 0
    for seed in range(40):  # new words each time, some of them very long
        text = " ".join(f"{seed}w{i:x}" + "long" * (i % 50) for i in range(100))
        assert list(memoryview(codec.encode([text])[0]).cast("I")) == whole.encode(text, add_special_tokens=False).ids
        most = max(most, codec.after_space.size)
    # The words of one text may come on top of the limit.
    assert 100_000 < most < 200_000


def test_encoding_equals_the_tokenizers_library_and_decodes_back(spark):
    odd = ["", " ", "a  b   c\n\n d \t", "it's we'll don't", "日本語 ١٢٣ ½", "👩‍👩‍👧", "x" * 2000, "<|endoftext|>one <|endoftext|>", "a\u0085b"]
    texts = [t or "" for _, t in TEXTS] + odd
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string").coalesce(1)
    encoded = bpe.encode(rows, tokenizer_path())
    expected = Tokenizer.from_file(tokenizer_path())
    for row in bpe.decode(encoded, tokenizer_path(), into="back").collect():
        assert list(memoryview(bytes(row.ids)).cast("I")) == expected.encode(row.text, add_special_tokens=False).ids
        assert row.back == row.text


def without_repeats(texts: list[tuple], length: int, joint: bytes) -> Counter:
    """By brute force: what is left of each list of byte strings without its repeated runs."""
    seen = Counter(tuple(t[k : k + length]) for _, t in texts for k in range(len(t) - length + 1))
    rows = []
    for i, t in texts:
        gone = {k + j for k in range(len(t) - length + 1) if seen[tuple(t[k : k + length])] > 1 for j in range(length)}
        rest = joint.join(w for k, w in enumerate(t) if k not in gone)
        rows.append((i, len(t), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(rest).hexdigest()))
    return Counter(rows)


@pytest.fixture(scope="module")
def patchwork(spark):
    """Texts cut and joined from the same few passages at many places, and one very long text."""
    rng, source = random.Random(6), [prose(seed, 120).split() for seed in range(5)]
    texts = list(TEXTS)
    for i in range(100, 160):
        words = prose(i, 10).split()
        for _ in range(rng.randrange(4)):
            start = rng.randrange(100)
            words += rng.choice(source)[start : start + rng.randrange(90)] + prose(rng.randrange(10**6), rng.randrange(6)).split()
        texts.append((i, "\u00a0 ".join(words) if i % 7 == 0 else " ".join(words)))
    texts.append((200, "  ".join([prose(200, 20_000), PASSAGE, "la " * 90])))
    return texts


@pytest.mark.parametrize(("unit", "length"), [("words", 35), ("bytes", 100)])
def test_repeats_are_removed_as_brute_force_does(spark, patchwork, no_docs, unit, length):
    split = bytes.split if unit == "words" else lambda data: [data[k : k + 1] for k in range(len(data))]
    expected = without_repeats([(i, split((t or "").encode())) for i, t in patchwork], length, b" " if unit == "words" else b"")
    docs = spark.createDataFrame([(*row, 1) for row in patchwork], SCHEMA + ", ids int")
    assert Counter(map(tuple, repeated_runs.remove_repeats(docs, unit, length).collect())) == expected
    assert repeated_runs.remove_repeats(no_docs, unit, length).count() == 0


@pytest.mark.parametrize("shard_words", [1_000, 300_000])
def test_passages_are_removed_as_brute_force_does(spark, patchwork, no_docs, monkeypatch, shard_words):
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard_words)
    expected = without_repeats([(i, (t or "").encode().split()) for i, t in patchwork], 35, b" ")
    docs = spark.createDataFrame([(*row, 1) for row in patchwork], SCHEMA + ", shard int")
    assert Counter(map(tuple, repeated_passages.remove_passages(docs).collect())) == expected
    assert repeated_passages.remove_passages(no_docs).count() == 0


def test_phrases_match_whole_words_only():
    automaton = repeated_passages.PhraseAutomaton(["a b c", "b c", "é a"])
    assert automaton.covered("x a b cc b c é a a b c".encode().split()).tolist() == [False] * 4 + [True] * 7
    assert repeated_passages.PhraseAutomaton([]).covered([b"a"]).tolist() == [False]


def changed_copies(seed: int, copies: int, words: int) -> list[str]:
    """A text and versions of it in which more and more words are changed."""
    rng, texts = random.Random(seed), [prose(seed, words).split()]
    for _ in range(copies):
        texts.append(rng.choice(texts).copy())
        texts[-1][rng.randrange(words)] = f"new{rng.randrange(10**9)}"
    return [" ".join(t) for t in texts]


def test_near_duplicates_equal_brute_force(spark):
    texts = [t for seed in range(12) for t in changed_copies(seed, 12, 60 + 10 * seed)]
    texts += [texts[0].upper(), "a b", "A  b", "a b c"]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for w in (t.lower().split() for t in texts)]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, len(sets[i]), c) for i, c in enumerate(component)]


def test_pages_that_share_boilerplate_form_no_group(spark):
    # Half of each page is the same, so the sets of two pages have a similarity of a third.
    boilerplate = [f"menu{i}" for i in range(100)]
    texts = [" ".join(boilerplate + [f"p{page}w{i}" for i in range(96)]) for page in range(1500)]
    rows = []
    for shingles in near_duplicates.shingle_sets(texts):
        least = near_duplicates.samples(shingles)
        sketch = np.frombuffer(near_duplicates.odd_sketch(least), dtype=np.int64)
        rows.append((near_duplicates.set_key(shingles), near_duplicates.band_keys(least).tolist(), sketch.tolist()))
    bands = Counter(band for _, keys, _ in rows for band in keys)
    assert max(bands.values()) > 2
    distinct = spark.createDataFrame(rows, "key long, bands array<long>, sketch array<long>")
    assert near_duplicates.likely_links(distinct, near_duplicates.most_differing(85)).count() == 0


def test_sketches_keep_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    lost = 0
    for _ in range(10_000):
        drawn = rng.integers(0, 1 << 64, 100, dtype=np.uint64)
        sets = [np.sort(drawn[:92]), np.sort(drawn[7:])]  # 85 of 100 are shared
        sketches = np.frombuffer(b"".join(near_duplicates.odd_sketch(near_duplicates.samples(s)) for s in sets), dtype=np.uint64)
        lost += not near_duplicates.links_within(np.arange(2), sets, sketches.reshape(2, -1), 85)
    assert lost == 0


def test_the_pipeline_drops_copies_of_similarity_0_8(spark):
    words = [f"w{i}" for i in range(104)]
    # 90 of 110 shingles are shared with the second text, 88 of 112 with the third.
    texts = [words, words[:94] + [f"x{i}" for i in range(10)], words[:92] + [f"y{i}" for i in range(12)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} in ({0, 2}, {1, 2})
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 3


def test_contamination(spark, docs, no_docs):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, "Short, ONE!"), (3, None), (None, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"], r.contaminated) for r in decontamination.decontaminate(docs, items).collect()}
    assert found[2] == (60, ["1"], True) and found[3] == (60, ["1"], True)
    assert found[10] == (2, ["2"], True) and found[1] == (0, [], False) and found[6] == (0, [], False)
    assert decontamination.decontaminate(docs, items.limit(0)).where("contaminated").count() == 0


def test_pattern_matches_of_personal_data():
    # Invented addresses and numbers.
    text = "a.b@mail.example.com, 10.0.0.256 10.0.0.1 card 4111 1111 1111 1111 +1 (555) 010-9999 x@y"
    found = [(personal_data.KINDS[k], text[s:e]) for k, s, e in personal_data.pattern_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert personal_data.pattern_spans("") == []


def test_the_span_field_adds_numbers_with_odd_separators(spark):
    # Invented numbers. The last text has slashes, which no pattern allows.
    rng = random.Random(3)
    texts = [f"call +1 555 {rng.randrange(100, 999)} {rng.randrange(1000, 9999)} about item{i} in room {i}" for i in range(60)]
    texts += [None, "", "call +1/555/010/9999 about item7"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA + ", kind string")
    field = personal_data.fit_field(docs)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, field).collect()}
    assert found[60].personal == found[61].personal == []
    assert [(s.kind, texts[62][s.start : s.end], s.by_pattern) for s in found[62].personal] == [("phone", "+1/555/010/9999", False)]
    assert all([s.by_pattern for s in found[i].personal] == [True] for i in range(60))
    assert personal_data.fit_field(docs, max_rows=20).weights.any()
    assert not personal_data.fit_field(docs.limit(0)).weights.any()


def test_vector_links(spark):
    rng = random.Random(4)
    base = [rng.gauss(0, 1) for _ in range(16)]
    near = [(i, [x + rng.gauss(0, 0.01) for x in base], 1) for i in range(5)]
    odd = [(5, None, 1), (6, [0.0] * 16, 1), (7, base, None), (8, base, 2), (9, [float("nan")] * 16, 1), (10, near[0][1], 1)]
    rows = spark.createDataFrame(near + odd, "vec_id long, embedding array<double>, label int").coalesce(1)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(rows).collect()}
    assert found == {i: (5, 0, i == 0) for i in (0, 1, 2, 3, 4, 10)} | {i: (0, i, True) for i in (5, 6, 7, 8, 9)}


def near_links(spark, x: np.ndarray, threshold: float) -> tuple[list, np.ndarray]:
    """The rows found for vectors of one label, in order, and the number of links that each really has."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = embeddings.near_duplicate_vectors(rows, threshold).collect()
    return sorted(found, key=lambda r: r.vec_id), (unit @ unit.T >= threshold).sum(axis=1) - 1


def test_links_between_tight_groups(spark):
    # Two groups of 100, whose vectors are all closer to their own group than to the other.
    angle = np.arccos(0.983)
    centres = np.zeros((2, 32))
    centres[0, 0], centres[1, :2] = 1, (np.cos(angle), np.sin(angle))
    x = np.repeat(centres, 100, axis=0) + np.random.default_rng(5).normal(0, 0.0002, (200, 32))
    found, expected = near_links(spark, x, 0.98)
    assert set(expected) == {199}
    assert {(r.n_links, r.component_id) for r in found} == {(199, 0)}


@pytest.mark.parametrize("size", [100, 10_000, 1_000_000, 100_000_000])
def test_lone_pairs_share_a_small_bucket_at_every_size(size):
    tables, signs = embeddings.bucket_shape(size, 0.98)
    same_side = 1 - np.arccos(0.98) / np.pi
    assert size / 2**signs <= embeddings.GROUP
    assert 1 - (1 - same_side**signs) ** tables >= 0.999


def test_classifiers_on_held_out_rows_and_without_labels(spark, sf001, docs, no_docs):
    from surveycal.llm import reports

    labels = reports.read_table(spark, sf001, "labels")
    scored = reports.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()
    known = reports.read_table(spark, sf001, "documents").select("doc_id", "lang")
    guessed = reports.document_language(spark, sf001).join(known, "doc_id").where("held_out")
    assert guessed.where("lang_pred = lang").count() >= 0.98 * guessed.count()
    none = quality.fit_quality(no_docs, labels.limit(0))
    assert {round(r.score, 3) for r in quality.score_quality(docs, none).collect()} == {0.5}
    silent = language.fit_language(no_docs.selectExpr("*", "text as lang"))
    assert {r.language.lang for r in language.identify(docs, silent).collect()} == {"und"}
    chain = toxicity.fit_chain(no_docs, labels.limit(0), ["toxic"])
    assert all(r.toxicity.toxic < 0.01 for r in toxicity.score_toxicity(docs, chain).collect())


def test_signs_that_count_are_no_letters():
    model = language.LanguageModel(["en"], np.zeros(1), np.zeros((language.BUCKETS, 1)))
    assert model.predict(["①", "½ ²", "Ⅳ", "12_3", "", None, "é", "語"])[0] == ["und"] * 6 + ["en"] * 2


def test_runs_across_slices_count_once(monkeypatch):
    def all_buckets(text):
        return Counter(b for _, points in language.slices([text]) for buckets in language.ngram_buckets(points) for b in buckets.tolist())

    text = prose(1, 20)
    whole = all_buckets(text)
    monkeypatch.setattr(language, "SLICE_CHARS", 7)
    assert all_buckets(text) == whole


def test_rare_languages_are_learned(spark):
    texts = [(i, prose(i, 8), "en") for i in range(600)] + [(i, "ein kleiner grüner Vogel singt", "de") for i in range(600, 606)]
    docs = spark.createDataFrame(texts, SCHEMA + ", lang string")
    model = language.fit_language(docs, max_rows=20)
    assert model.languages == ["de", "en"] and np.exp(model.log_prior[1]) > 0.98
    assert model.predict(["grüner Vogel", "the quick brown fox"])[0] == ["de", "en"]
