"""The stages of the corpus pipeline on small made-up rows, and a whole run."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from surveycal.llm import decontamination, near_duplicates
from surveycal.llm.reports import read_table, tokenizer_path

ITEM = " ".join(f"question{i}" for i in range(20))
# Invented texts and address. The last three columns have names that stages use themselves.
ROWS = [
    (1, f"before {ITEM} after"),
    (2, "write to jo@mail.example.com today"),
    (3, None),
    (4, ""),
    (4, ""),
    (None, "no id here"),
]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "score", "row_key", "text_key"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", None, len(text or ""), 7, 8, 9) for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int, row_key int, text_key int")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_rows(spark, docs, folder):
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == COLUMNS
        rows = found.collect()
        assert {(r.score, r.row_key, r.text_key) for r in rows} == {(7, 8, 9)}
        kept[name] = sorted(((r.doc_id, r.text) for r in rows), key=str)
        assert stage(spark, docs.limit(0), folder).count() == 0
    everything = sorted(ROWS, key=str)
    assert kept["quality"] == everything
    assert kept["near_duplicates"] == sorted(set(ROWS), key=str)
    assert kept["decontamination"] == [r for r in everything if r[0] != 1]
    redacted = dict(kept["personal_data"])
    assert "jo@mail" not in redacted[2] and redacted[2].startswith("write to ") and redacted[1] == ROWS[0][1] and redacted[3] is None


def test_whole_run(spark, sf0001):
    tokens = corpus_pipeline.run(spark, sf0001).collect()
    assert 0 < len({r.doc_id for r in tokens}) == len(tokens) < read_table(spark, sf0001, "documents").count()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [(r.doc_id, tokenizer.decode(list(memoryview(bytes(r.ids or b"")).cast("I")), skip_special_tokens=False)) for r in tokens]
    left = spark.createDataFrame(texts, "doc_id long, text string")
    assert near_duplicates.near_duplicates(left).where("not kept and n_shingles > 20").count() == 0
    assert decontamination.decontaminate(left, read_table(spark, sf0001, "benchmark")).where("contaminated").count() == 0
