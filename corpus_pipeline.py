"""The corpus pipeline: from raw documents to token files for training.

Each stage takes the documents that the one before it kept, and all but the last return the
columns of the documents table: texts of low quality go, one document of each group of near
duplicates stays, documents with benchmark passages go, sources are mixed to their target
weights, and the result is written as token files.

Rows are kept or dropped one by one, whatever their ids: repeated and NULL ids never take an
unrelated text with them. NULL and empty texts count as copies of each other, so one row of them
stays. Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.common import held_out, table
from starlens.llm.decontaminate import remove_contaminated
from starlens.llm.mixing import mix_documents
from starlens.llm.quality import KEEP_SCORE, score_quality, train_quality
from starlens.llm.simhash import simhash_components
from starlens.llm.token_files import token_index
from starlens.session import job_dir, new_run_id

ROW = "__row_number"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, does not reject."""
    model = train_quality(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return score_quality(docs, model).where(F.col("quality_score") >= KEEP_SCORE).select(*docs.columns)


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """`docs` with a number for each row (column ROW). They are stored, so every later read sees the
    same numbers."""
    path = job_dir(docs.sparkSession, "numbered_rows", new_run_id())
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row of each group of near duplicates."""
    rows = with_row_numbers(docs)
    extra = simhash_components(rows, id_col=ROW).where("id != component").select(F.col("id").alias(ROW))
    return rows.join(extra, ROW, "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return remove_contaminated(with_row_numbers(docs), table(spark, folder, "benchmark"), id_col=ROW).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated, left out or cut so that each source has its share of the words."""
    return mix_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, and where each document lies in them."""
    return token_index(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`. Each result is written as Parquet under
    the checkpoint folder and read again, so a lost executor costs no finished stage."""
    docs = table(spark, folder, "documents")
    out = job_dir(spark, "corpus_pipeline", new_run_id())
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
