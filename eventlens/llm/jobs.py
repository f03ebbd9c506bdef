"""Jobs over the corpus tables: each takes (spark, folder of tables) and returns a DataFrame.

They apply the operators of this package to whole tables with production
settings and report digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    byte_bpe, embeddings, fill_middle, fingerprints, ngram_join, packing, pii, quality, substrings, toxicity, unigram,
)
from eventlens.llm.groups import components as groups_of
from eventlens.llm.texts import documents, whole_text


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode the ids, and digest both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = documents(spark, base).select("doc_id", byte_bpe.round_trip("text", ranks).alias("c")).select("doc_id", "c.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    packed = packing.pack_documents(documents(spark, base), tokenizer_file("word_bpe_49k.json").decode())
    return packed.withColumn("ids_crc32", F.crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens of every document under the unigram reading of a piece vocabulary."""
    vocabulary = unigram.piece_scores(tokenizer_file("piece_bpe_32k.model"))
    return documents(spark, base).select("doc_id", unigram.count_tokens("text", vocabulary).alias("n_tokens"))


def edited_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with both the copy and the next document.

    The copy's last quarter is replaced by the start of the next document.
    """
    docs = documents(spark, base).select(
        "doc_id", whole_text().alias("text"), fingerprints.fingerprint("text").alias("print")
    )
    size = F.length("text")
    edited = F.concat(
        F.substring("text", F.lit(1), size - F.floor(size / 4).cast("int")),
        F.substring("next_text", F.lit(1), F.floor(size / 4).cast("int")),
    )
    rows = (
        fingerprints.with_next(docs, "doc_id", ["text", "print"])
        .select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
        .withColumn("edited_print", fingerprints.fingerprint("edited"))
    )
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.lower(F.hex("print")).alias("fingerprint"),
        F.lower(F.hex("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness("print", "edited_print").alias("near_edited"),
        fingerprints.likeness("print", "next_print").alias("near_next"),
    )


def _with_fold(rows: DataFrame) -> DataFrame:
    """Mark the quarter of the ids whose labels no model may learn from."""
    return rows.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)


def training_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels outside the held-out quarter."""
    return _with_fold(spark.read.parquet(f"{base.rstrip('/')}/labels.parquet")).filter("not held_out")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document for toxicity and count its toxic passages."""
    docs = documents(spark, base)
    model = toxicity.fit(docs, training_labels(spark, base))
    scored = _with_fold(docs.select("doc_id", toxicity.score("text", model).alias("found")))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"),
        F.size("found.passages").alias("passages"),
    )


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document for quality."""
    docs = documents(spark, base)
    model = quality.fit(docs, training_labels(spark, base))
    scored = _with_fold(docs.select("doc_id", quality.score("text", model).alias("score")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Find personal data in every document; counts and digest cover the plain forms, spans all."""
    docs = documents(spark, base)
    found = docs.select("doc_id", pii.find("text", pii.fit(docs)).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [
        F.size(kinds).cast("long") - F.size(F.array_remove(kinds, kind)) for kind in pii.KINDS
    ]
    counts = [count.alias(f"n_{kind}") for count, kind in zip(counts, pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Link vectors of equal label with a cosine of 0.98 or more, and keep the smallest id of each linked group."""
    table = spark.read.parquet(f"{base.rstrip('/')}/embeddings.parquet")
    distinct = embeddings.distinct_vectors(table, "vec_id", "embedding", "label").checkpoint()
    pairs = embeddings.near_pairs(distinct).checkpoint()
    ways = pairs.union(pairs.select("b", "a")).toDF("id", "other")
    copies = distinct.select(F.col("id").alias("other"), "copies")
    links = ways.join(copies, "other").groupBy("id").agg(F.sum("copies").alias("others"))
    groups = distinct.join(links, "id", "left").join(groups_of(pairs), "id", "left")
    found = groups.select(
        "label", "vector",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    rows = table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard index of 0.85 or more."""
    return ngram_join.similar_groups(documents(spark, base), size=4, percent=85)


def repeats_removed(spark: SparkSession, base: str) -> DataFrame:
    """Remove from every document the 50-byte strings that an earlier document holds."""
    rows = substrings.without_repeats(documents(spark, base))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def middles_moved(spark: SparkSession, base: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle example, and restore it from that."""
    moved = documents(spark, base).select("doc_id", fill_middle.fill_in_middle("text", "doc_id").alias("m")).select("doc_id", "m.*")
    restored = fill_middle.original_sha256("output", "form")
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", restored.alias("restored_sha256"))
