"""The corpus operators applied to the stored tables ``documents``, ``pages``, ``embeddings`` and ``labels``.

Each job takes the session and the folder that holds ``<table>.parquet``.
Where a job learns from the corpus, rows are set aside by a checksum of their
id, so that every run holds out the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import html_text, katz, manifest, mixing, nearest, negatives, pieces, privacy, quality, repeats, shards, text_links, vector_links
from bizlens.llm.common import free_name
from bizlens.session import checkpointed
from bizlens.sources.tables import read_table

# Shares of the training mix: long texts before notes, and less English than the crawl holds.
TARGET_MIX = {
    ("article",): 0.85, ("note",): 0.15,
    **{(domain, lang): weight for domain in ("article", "note") for lang, weight in {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}.items()},
}
SOURCE_TEMPER = 0.5  # sources are not known beforehand: each weighs as the square root of its tokens, so that no large one drowns the others


def set_aside(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the held-out part; rows without an id never do."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def embedding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links, component and the one to keep, for every vector."""
    return vector_links.linked_vectors(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding", least_cosine=0.95)


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate documents: class, links and the one to keep, for every document."""
    return text_links.near_copies(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labelled ones."""
    held_out = set_aside("doc_id", 4, 2)
    scores = quality.score_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to pieces and decoded again, as counts and checksums of both."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    coded = pieces.with_pieces(docs, pieces.model_path(tokenizer_dir))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in eight shards, and where it would be with a ninth."""
    placed = shards.placed_documents(read_table(spark, source_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def nearest_embeddings(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten nearest embeddings, by their sign codes, of every fiftieth one."""
    rows = read_table(spark, source_dir, "embeddings")
    codes = checkpointed(rows.select(F.col("vec_id").alias("id"), nearest.sign_code(F.col("embedding")).alias("code")))
    found = nearest.nearest_codes(codes, codes.filter(F.col("id") % 50 == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "distance")


def mix_documents(docs: DataFrame, epoch: str | None = None) -> DataFrame:
    """``docs`` drawn to ``TARGET_MIX``, by length and language, and to tempered shares of the sources."""
    domain = free_name(docs, "domain")
    mix = mixing.mixed(docs.withColumn(domain, mixing.by_length()), [domain, "lang", "source"], TARGET_MIX, epoch=epoch, temper=SOURCE_TEMPER)
    return mix.drop(domain)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of the training mix, each with the epoch that reads it."""
    return mix_documents(read_table(spark, source_dir, "documents"), epoch="epoch").select("doc_id", "lang", "source", "epoch")


def document_privacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data and disclosing terms of every document, as counts and places."""
    found = privacy.private_data(read_table(spark, source_dir, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS]
    base = privacy.span_list(F.col("spans"))
    return found.select(
        "doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        privacy.span_list(F.concat("spans", "terms")).alias("spans"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document, by a model of four fifths of them."""
    return katz.score_texts(read_table(spark, source_dir, "documents"), set_aside("doc_id", 5, 1))


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's digest, the root of the dataset's manifest, and the proof that leads from one to the other."""
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return manifest.row_proofs(read_table(spark, source_dir, "documents"), "doc_id", "source", manifest.row_digest(*fields))


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of 50 or more words that an earlier one has, as counts and a checksum."""
    return repeats.without_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def embedding_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding: five for each of its five best positives."""
    rows = read_table(spark, source_dir, "embeddings")
    return negatives.hard_negatives(negatives.in_whole_numbers(rows, "embedding"), F.col("vec_id") % 100 == 0, "vec_id", "embedding", "label")
