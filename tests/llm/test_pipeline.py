"""Every stage of the corpus pipeline on small tables: odd rows, clashing columns and empty tables."""

import os
import random

import pytest

import corpus_pipeline

#: the documents' columns, and names that the stages use themselves
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, plan string, node int, band int, size int, row int, a int, copies int"


def prose(seed, n_words=150):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n_words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of made-up tables."""
    root = str(tmp_path_factory.mktemp("corpus"))
    leaked = prose("leak", 60)
    texts = [prose(i) for i in range(40)]
    texts += [texts[0], texts[1].replace(" ", "  ", 1), f"{prose('x')} {leaked} {prose('y')}", None, "", "short", prose("long", 30_000)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, "p", 1, 2, 3, 4, 5, 6) for i, t in enumerate(texts)]
    for name, data, schema in [
        ("documents", rows, COLUMNS),
        ("labels", [(i, 1, 0) for i in range(40)], "doc_id bigint, quality int, toxic int"),
        ("benchmark", [(1, leaked), (2, None)], "item_id bigint, text string"),
    ]:
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        assert found.exceptAll(docs.crossJoin(spark.range(2)).select(docs.columns)).count() == 0, name
        kept.append({r.doc_id for r in found.select("doc_id").collect()})
        docs = spark.createDataFrame(found.collect(), found.schema)
    good, single, clean, mixed = kept
    assert set(range(43)) | {46} == good
    assert good - single == {40, 41}
    assert single - clean == {42}
    assert mixed <= clean


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_whole_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r.n_tokens > 0 for r in rows) and not {r.doc_id for r in rows} & {40, 41, 42, 43, 44, 45}


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).count() == 0, name
