"""A corpus made ready for training, in five stages.

Toxic documents go, one of each group of near duplicates stays, documents with benchmark
passages go, secrets are masked, and what is left is turned into tokens. Each stage is a
function of (spark, docs, tables_dir); its result is stored and is the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelsync.llm import bpe, decontamination, secrets, simhash, toxicity
from channelsync.session import materialize, new_work_dir
from channelsync.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the clause grammar doesn't call toxic."""
    grammar = toxicity.trained_on_tables(spark, tables_dir)
    return docs.where(toxicity.toxicity(F.col("text"), grammar) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each SimHash class, once; all documents without an id."""
    classes = simhash.near_duplicate_classes(docs, shingle_words=3, max_bits=2)
    kept = classes.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi")
    return named.unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of ten words from the benchmark."""
    found = decontamination.with_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("passages.n_hit = 0").drop("passages")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in the place of each secret."""
    masked = docs.withColumn("text", secrets.redacted(F.col("text"), secrets.default_vocabulary()))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, and digests of them and of the text that they decode to."""
    tokens = bpe.token_digests(F.col("text"), bpe.default_tokenizer(), keep_ids=True)
    return docs.select("doc_id", "lang", "source", tokens.alias("t")).select("doc_id", "lang", "source", "t.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of ``tables_dir`` through all stages."""
    docs, work = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{work}/{k}")
    return docs
