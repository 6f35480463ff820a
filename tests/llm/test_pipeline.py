"""The stages of the document pipeline on small tables made up for the test."""

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, features string, score int, n_words string, items int, n_chars long, document int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good texts, bad ones (even ids below 200), copies, benchmark passages and a made-up credential."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdeilnorst") for _ in range(pick.randrange(3, 9)))
    text = lambda n: " ".join(word() for _ in range(n)) + "."
    texts = {i: text(60) if i % 2 else (word() + "!! ").upper() * 40 for i in range(200)}
    passage = text(30)
    texts |= {301: texts[1], 303: f"{texts[3]} more", 305: f"{text(20)} {passage}",
              307: f"{text(60)} password=hunter22secret", 309: text(20_000)}
    rows = [(i, x, "mine", 5, "mine", 6, len(x), 7) for i, x in texts.items()]
    odd = [(401, None, None, None, None, None, None, None), (403, "", "mine", 5, "mine", 6, 0, 7)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows + odd + rows[5:6], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def test_each_stage_on_odd_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, tables)
    ids = {r.doc_id for r in good.collect()}
    assert ids >= {*range(1, 200, 2), 301, 303, 305, 307} and not ids & {*range(0, 200, 2)}
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, tables)
    kept = sorted(r.doc_id for r in one.where("doc_id % 2 = 1").collect())
    assert kept == [*range(1, 200, 2), 305, 307, 309, 401, 403]
    clean = corpus_pipeline.drop_contaminated(spark, docs, tables)
    assert docs.exceptAll(clean).select("doc_id").collect() == [(305,)]
    masked = corpus_pipeline.mask_secrets(spark, docs, tables)
    changed = masked.exceptAll(docs).collect()
    assert [r.doc_id for r in changed] == [307] and "hunter22" not in changed[0].text
    assert changed[0].n_chars == len(changed[0].text)
    for stage in (good, one, clean, masked):
        assert stage.columns == docs.columns
        assert stage.where("doc_id = 5").first()[2:6] == ("mine", 5, "mine", 6)


def test_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
