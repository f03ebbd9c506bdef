"""Each stage of the corpus pipeline, and all in a row, on a small corpus; all texts are made up."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone cloud paper light green over under seven maps drift lamp wood salt iron glass field road".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts, toxic ones, copies, a shared passage, personal data, an empty and a null text."""
    pick, texts = random.Random(11), []

    def prose(words: int) -> str:
        return " ".join(pick.choice(WORDS) + pick.choice(WORDS)[:2] for _ in range(words))

    for i in range(200):
        texts.append(prose(60) + (" snurf blarg snurfed blargish snurf blarg" if i % 4 == 0 else ""))
    passage = prose(70)
    clean = [prose(80), f"{prose(50)} {passage} {prose(50)}", f"{prose(50)} {passage} {prose(50)}", f"{prose(40)} mail jo.doe@example.org {prose(40)}"]
    texts += [*clean, clean[0], clean[0].replace(clean[0].split()[-1], "end"), "", None]
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def kept(rows) -> dict:
    return {r.doc_id: r.text for r in rows.collect()}


def test_stages_do_their_part_and_keep_the_rest(spark, corpus):
    folder, texts, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)
    civil = stage["toxicity"](spark, docs, folder)
    assert civil.columns == docs.columns
    left = set(kept(civil))
    assert len([i for i in left if i < 200 and i % 4 == 0]) <= 5 and {*range(200, 208)} <= left and len(left) >= 150
    single = kept(stage["near copies"](spark, docs, folder))
    assert set(range(208)) - set(single) == {204, 205}
    cut = kept(stage["repeated passages"](spark, docs.filter("doc_id in (201, 202, 206, 207)"), folder))
    assert cut[201] == texts[201] and passage[1:-1] not in cut[202] and cut[202][:200] == texts[202][:200] and cut[206] == cut[207] == ""
    masked = kept(stage["personal data"](spark, docs, folder))
    assert masked[203] == texts[203].replace("jo.doe@example.org", "<email>") and masked[200] == texts[200] and masked[207] == ""
    pieces = stage["packing"](spark, docs, folder).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert len(pieces) == len(texts) and all(r["sum(length)"] == r["max(doc_tokens)"] for r in pieces)


def test_the_whole_pipeline_packs_what_the_stages_keep(spark, corpus):
    folder, texts, _ = corpus
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert {200, 201, 202, 203} <= packed and not {204, 205} & packed and packed <= set(range(len(texts)))


def test_stages_take_empty_tables(spark, corpus):
    folder = corpus[0]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
