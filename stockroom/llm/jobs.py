"""The corpus operators applied to the ``documents`` table, with the settings used in production.

Every job takes the session and the folder that holds the tables, reads the
whole table and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.encoding import decode, encode, read_ranks
from stockroom.llm.exact import exact_duplicates
from stockroom.llm.fill_in_middle import fill_in_middle, restored
from stockroom.llm.fingerprints import edit_fingerprints
from stockroom.llm.language import fit_languages, predict_languages
from stockroom.llm.lines import without_boilerplate
from stockroom.llm.mixing import mixed_sample
from stockroom.llm.quality import Trees, fit_quality, id_fold, quality_scores
from stockroom.llm.repeated_bytes import without_repeated_bytes
from stockroom.llm.runs import without_periodic_runs
from stockroom.llm.simhash import simhash_components
from stockroom.llm.substrings import without_repeated_passages
from stockroom.llm.token_counts import token_counts
from stockroom.llm.topics import learned_topics

#: A text is good enough from this quality score on.
MIN_QUALITY = 0.3
#: Texts with more tokens don't fit a training sequence.
MAX_TOKENS = 512


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints over four-word shingles, linked at four differing bits or fewer."""
    return (simhash_components(documents(spark, data_dir), shingle_words=4, max_bits=4)
            .withColumnRenamed("id", "doc_id"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts; of each group the latest document stays."""
    return (exact_duplicates(documents(spark, data_dir), keep="largest")
            .withColumnRenamed("id", "doc_id"))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and draw of every document for a corpus with flattened source, language and topic shares."""
    return mixed_sample(learned_topics(documents(spark, data_dir)), F.col("topic")).drop("text")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten sources or more share."""
    return without_boilerplate(documents(spark, data_dir), min_sites=10)


def quality_model(spark: SparkSession, data_dir: str) -> Trees:
    """Fitted on the labelled documents outside the held-out fold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(id_fold("doc_id", 5) != 0)
    return fit_quality(documents(spark, data_dir), labels)


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row is in a fold; one without an id is in none."""
    return F.coalesce(id_fold(id_column, folds) == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from its text alone."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return (quality_scores(docs, quality_model(spark, data_dir))
            .select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                    (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = documents(spark, data_dir)
    held_out = in_fold("doc_id", 4, 2)
    found = predict_languages(docs, fit_languages(docs.where(~held_out))).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a training sequence."""
    return (token_counts(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit")))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur twice."""
    return (without_repeated_passages(documents(spark, data_dir), window=35)
            .select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return edit_fingerprints(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = encode(documents(spark, data_dir), ranks)
    return found.select(F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2(decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def byte_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes or more that occur twice."""
    return (without_repeated_bytes(documents(spark, data_dir), window=200)
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the documents with a middle part moved to the end, and the digest of the text rebuilt from that."""
    found = fill_in_middle(documents(spark, data_dir), share=0.5, suffix_first=0.8, seed=42)
    return found.select(F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form",
                        F.length("prefix").cast("long").alias("prefix_chars"), F.length("middle").cast("long").alias("middle_chars"),
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: how many, the one with most repeats, and digests of all and of what is left."""
    def earlier(a: Column, b: Column) -> Column:
        more = a.length * b.period - b.length * a.period  # compares length / period exactly
        return (F.when(more != 0, -F.signum(more)).when(a.start != b.start, F.signum(a.start - b.start))
                .otherwise(F.signum(a.period - b.period)).cast("int"))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = (without_periodic_runs(docs, min_words=24, min_repeats=3)
             .withColumn("most", F.get(F.array_sort("runs", earlier), F.lit(0))))
    return found.select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                        F.floor(F.lit(1000) * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
