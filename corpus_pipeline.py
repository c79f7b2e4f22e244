"""From raw documents to encoded training text.

Low-quality documents go, one of each group of near copies stays, personal data
is hidden, sources are mixed to their target shares, and the texts are encoded.
Each stage takes the session, the documents that the stage before it kept, and
the folder of the stored tables.  Stages are written to the shared checkpoint
folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm import jobs, pieces, privacy, quality, text_links
from bizlens.session import stored
from bizlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return quality.good_documents(docs, read_table(spark, source_dir, "labels"), least=0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return text_links.one_of_each(docs)


def hide_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with personal data, and the terms that disclose it, replaced."""
    cleaned = privacy.without_private_data(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents drawn to the target shares; one that is read twice appears twice."""
    return jobs.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """doc_id, piece ids and the text they decode to."""
    return pieces.with_pieces(docs.select("doc_id", "text"), pieces.model_path()).select("doc_id", "token_ids", "decoded")


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("private data", hide_private_data),
    ("mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the stored documents; each but the last is written as Parquet and read again."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, source_dir)
