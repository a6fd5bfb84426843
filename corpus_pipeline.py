"""From raw documents to token files: what a training corpus goes through, stage by stage.

Every stage takes (spark, docs, base_dir), calls one operator of
``marketlens.llm`` and returns the documents that it keeps; the last returns
their token ids.  ``run`` applies the stages to the documents table and writes
each result as Parquet below the checkpoint folder, so a later stage starts
from files and a lost executor repeats one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import contamination, jobs, near_duplicates, quality_rules, token_store
from marketlens.session import checkpoint_root


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``dropped``; all other columns and rows stay, null ids too."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules accept, fitted on those with a label that is not held out."""
    labels = jobs.table(spark, base_dir, "labels").where(~jobs.held_out(F.col("doc_id")))
    labelled = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    score = quality_rules.fit_quality(quality_rules.with_statistics(labelled), labels).score()
    # The row travels as one value, whatever its columns are called.
    judged = docs.select(F.struct("*").alias("row"), *quality_rules.statistics_columns(F.col("text")))
    return judged.where(score >= 0.5).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80 % shared."""
    return without(docs, near_duplicates.near_duplicates(docs).where("NOT kept"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which benchmark items cover less than one word in 20."""
    found = contamination.find_contamination(docs, jobs.table(spark, base_dir, "benchmark"), jobs.WINDOW_WORDS)
    # Written first: a filter that Spark pushes down would split every text once more.
    verdicts = jobs.with_verdict(found).select("doc_id", "contaminated").checkpoint()
    return without(docs, verdicts.where("contaminated"))


def draw_mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents drawn to the target weights of languages and sources, each once at most."""
    drawn = jobs.draw_mixture(docs, epochs=1)
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi")


def write_token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the documents, written as token files and read back: doc_id, start, n_tokens, tokens."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid4().hex}"
    token_store.write_tokens(docs, path, jobs.tokenizer_path(), jobs.END_ID)
    return token_store.read_tokens(spark, path)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_texts),
    ("mixture", draw_mixture),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``base_dir`` and return the last one's result."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = jobs.table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
