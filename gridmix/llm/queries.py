"""Queries over a folder of corpus tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.credentials import credential_report
from gridmix.llm.decontamination import contamination
from gridmix.llm.filter_audit import failure_counts, filter_audit, text_checks
from gridmix.llm.fingerprints import edited_fingerprints
from gridmix.llm.hidden_markov import count_words, score_texts, train_markov
from gridmix.llm.languages import predict_languages, train_languages
from gridmix.llm.licences import licence_labels
from gridmix.llm.main_text import extract_main_text, train_main_text
from gridmix.llm.mixing import mix_sources
from gridmix.llm.near_duplicates import near_duplicate_groups
from gridmix.llm.stored import stored
from gridmix.llm.token_alignment import align_tokenizers
from gridmix.llm.token_files import read_token_files, write_token_files
from gridmix.llm.top_products import top_products
from gridmix.session import job_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_file_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and find each one again in them."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = job_folder(spark, "token-files")
    out = out if "://" in out or out.startswith("file:") else f"file://{out}"
    write_token_files(_table(spark, folder, "documents"), out, vocabulary, end_id=2, by_word=True)
    return read_token_files(spark, out)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a hidden Markov model learned from six of seven folds."""
    docs = _table(spark, folder, "documents")
    training = docs.where(_fold(7) != 2).select(F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(count_words(training), "word-counts")
    scores = score_texts(docs, train_markov(training, counts), counts)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, and a digest of the strong ones."""
    found = credential_report(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licence_labels(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, next to those of an edited copy and of its neighbour."""
    return edited_fingerprints(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = _table(spark, folder, "documents")
    model = train_languages(docs.where(_fold(4) != 2))
    held = docs.select("doc_id", (_fold(4) == 2).alias("held_out"))
    return held.join(predict_languages(docs, model), "doc_id").select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark passages."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate texts of every document."""
    return near_duplicate_groups(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of sources takes from every document."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages")
    return extract_main_text(pages, train_main_text(pages))


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of every fiftieth vector with all others."""
    return top_products(_table(spark, folder, "embeddings"), F.col("id") % 50 == 0, k)


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(_table(spark, folder, "documents"), os.path.join(home, "byte_bpe_50k.json"),
                            os.path.join(home, "piece_bpe_32k.model"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from every language, in all orders of the filters."""
    docs, checks = text_checks(_table(spark, folder, "documents"))
    return filter_audit(failure_counts(docs, _table(spark, folder, "labels"), checks), "ABCDE")
