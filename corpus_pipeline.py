"""The corpus pipeline: from raw documents to token ids worth training on.

Low-quality documents go, one document of each near-duplicate group stays,
documents that hold benchmark passages go, secrets are masked, and what is left
is encoded.

Every stage judges rows, not ids: null and repeated ids are like any others, an
empty table stays empty, and columns beyond those of the documents are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm import bpe, decontamination, quality, secrets, simhash
from riskbook.llm.graph import stored
from riskbook.llm.tables import read_documents, read_table
from riskbook.session import fresh_work_dir


#: Names a row within a stage.
ROW = "_corpus_row"


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row. Stored, since a row must keep its number
    when the stage reads it again."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def without_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` but for those whose numbers ``gone`` lists in ``doc_id``. The list is
    stored, so Spark knows its size and shuffles no texts if it is small."""
    listed = stored(gone.select(F.col("doc_id").alias(ROW)), "gone")
    return rows.join(listed, ROW, "left_anti").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules, learnt from the labels, accept."""
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels"))
    scored = quality.score_documents(docs, model)
    return scored.where("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the first row, of each SimHash group. Texts without words are one group."""
    rows = numbered_rows(docs)
    groups = simhash.near_duplicate_groups(rows.select(F.col(ROW).alias("doc_id"), "text"))
    return without_rows(rows, groups.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    rows = numbered_rows(docs)
    found = decontamination.contamination(
        rows.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    return without_rows(rows, found.where("n_hit > 0"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and lengths brought up to date."""
    return secrets.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each text's token ids."""
    return bpe.encode_documents(docs)


STAGES = [
    ("keep_good_quality", keep_good_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("mask_secrets", mask_secrets),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents in turn. Each result is written to the
    shared work folder and read back, so a lost executor costs one stage at most."""
    docs = read_documents(spark, data_dir)
    work = fresh_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
