"""Prepare the documents table for language-model training, stage by stage.

Toxic documents go first, then near copies, then passages that an earlier
document holds. Personal data is masked, and what is left is packed into
training sequences. Every stage takes and returns the columns of documents,
except the last, which returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import ngram_join, packing, pii, substrings, toxicity
from eventlens.llm.jobs import tokenizer_file, training_labels
from eventlens.llm.texts import documents
from eventlens.session import job_folder

#: Documents at least this likely to be toxic are rejected.
TOXIC = 0.5
#: Bytes of the shortest passage that counts as repeated: less than fifty words, more than a phrase.
PASSAGE = 100


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The same columns with another text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxic passages, if any, are what chance allows."""
    model = toxicity.fit(docs, training_labels(spark, sf_dir))
    return docs.filter(toxicity.score("text", model)["score"] < TOXIC)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near copies (five-word n-grams, Jaccard index 0.8)."""
    groups = ngram_join.similar_groups(docs)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id holds; the documents stay."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = substrings.without_repeats(docs, length=PASSAGE, carried=tuple(others))
    # A cut through a character leaves parts of it, which are dropped.
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    return _with_text(rows.select("doc_id", text.alias("text"), "rest.*"), F.col("text")).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return _with_text(docs, pii.redact("text", pii.fit(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each result is written and read again."""
    folder = job_folder(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
