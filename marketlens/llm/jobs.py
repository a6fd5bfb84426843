"""Ready-to-run jobs of corpus preparation: (spark, base_dir) -> DataFrame with production parameters."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, contamination, hard_negatives, licences, mixture, near_duplicates, personal_data, quality_rules, secrets, token_alignment, token_counts, token_store, url_rules, vector_links
from marketlens.session import checkpoint_root

#: Words that benchmark items and documents must have in common to count.
WINDOW_WORDS = 13
#: A document is contaminated if benchmark items cover at least one of so many of its words.
CONTAMINATED_ONE_IN = 20
#: Context length of the model that documents are measured against.
CONTEXT_TOKENS = 512
#: End-of-document id in token files.
END_ID = 2
#: Target weights of languages; sources within a language weigh the same.
LANGUAGE_WEIGHTS = {"src/en": 5.0, "src/de": 2.0, "src/fr": 2.0, "src/es": 1.0}
#: Share of the corpus' tokens that a mixture holds.
MIXED_SHARE = 0.8


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of the folder; operators on it may write to the session's checkpoint folder."""
    checkpoint_root(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file, by default the byte-level BPE one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, grouped, with each vector's number of links."""
    return vector_links.link_vectors(table(spark, base_dir, "embeddings"), 0.95)


def with_verdict(found: DataFrame) -> DataFrame:
    """Mark documents of which benchmark items cover one word in 20 or more."""
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document benchmark items cover, and by which items."""
    found = contamination.find_contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), WINDOW_WORDS)
    items = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    digest = F.sha2(F.array_join(items, ",").cast("binary"), 256)
    return with_verdict(found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256")))


def mixture_levels() -> dict[str, Column]:
    """Domain (the letters that a source's name begins with), language and source."""
    return {"domain": F.regexp_extract("source", "^[a-z]*", 0), "lang": F.col("lang"), "source": F.col("source")}


def draw_mixture(docs: DataFrame, epochs: int) -> DataFrame:
    """The mixture of ``docs`` in target weights, measured in tokens of the tokenizer."""
    counted = token_counts.count_tokens(docs, tokenizer_path(), keep=["lang", "source"], load=byte_bpe.load)
    return mixture.mix_sources(counted, mixture_levels(), LANGUAGE_WEIGHTS, MIXED_SHARE, epochs, tokens=F.col("n_tokens"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents drawn to target weights of languages and equal ones of sources, in up to two epochs."""
    return draw_mixture(table(spark, base_dir, "documents"), epochs=2)


def personal_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts by format, and spans as kind:begin:end."""
    found = personal_data.find_personal_data(table(spark, base_dir, "documents"))
    kinds = [entry.kind for entry in personal_data.FORMATS]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    both = F.concat("base", "added")
    every = F.concat(*(F.array_sort(F.filter(both, _is_kind(kind))) for kind in [*kinds, "key"]))
    return found.select("doc_id", *map(count, kinds), F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), joined(every).alias("spans"))


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token-id files below the checkpoint folder and describe each document from them."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid4().hex}"
    token_store.write_tokens(table(spark, base_dir, "documents"), path, tokenizer_path(), END_ID)
    return token_store.token_checksums(token_store.read_tokens(spark, path))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    counted = token_counts.count_tokens(table(spark, base_dir, "documents"), tokenizer_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may learn from: a third of all, by a checksum of their ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score of each document, from a model fitted on the labels that are not held out."""
    statistics = quality_rules.with_statistics(table(spark, base_dir, "documents")).checkpoint()
    labels = table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    score = quality_rules.fit_quality(statistics, labels).score()
    scored = statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages' URLs to allow or block, and the site rule or else the word rule that decides."""
    judged = url_rules.judge_urls(table(spark, base_dir, "pages"))
    by_word = F.col("rule").startswith("*")
    return judged.select("page_id", "host", "path", F.when(~by_word, F.col("rule")).alias("rule"), "verdict", F.when(by_word, F.col("rule")).alias("word_rule"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names, with the places of the phrases that name them."""
    found = licences.scan_licences(table(spark, base_dir, "documents"))
    begins = F.transform("places", lambda place: place["begin"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(begins).alias("first_word"),
        F.array_max(begins).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share 80 % or more of their four-word shingles, grouped."""
    return near_duplicates.near_duplicates(table(spark, base_dir, "documents"), shingle_words=4, percent=80)


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, and spans as kind:begin:end in order of place."""
    found = secrets.scan_secrets(table(spark, base_dir, "documents"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    counts = [F.size(F.filter("spans", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh has the next label, as noise in the labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.integer_vectors(table(spark, base_dir, "embeddings"), label)
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0)


def token_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the byte-level tokens of each document correspond to those of the piece model."""
    docs = table(spark, base_dir, "documents")
    return token_alignment.compare_tokenizers(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
