"""The corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.llm import alignment, bpe, chat, decontaminate, language_model, lines, near_sets, pages, quality, repeats, suffixes, vector_codes, vectors
from featureline.llm.corpus import stored

GOOD = 0.3  # least score of a document that counts as good


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(column: str = "doc_id") -> Column:
    """One of five folds of an id: crc32 of its digits modulo 5."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5


def vocabulary_path() -> str:
    """Rank file of the multilingual byte vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    return bpe.digests(_table(spark, folder, "documents"), vocabulary_path())


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    scored = language_model.score_texts(_table(spark, folder, "documents"), fold() != 1)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses to 20-word passages found earlier, and a digest of the rest."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    table = _table(spark, folder, "pages")
    found = pages.extract_text(table, pages.learn_weights(table))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the edits between the two."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def group_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under links of at least 85 % shared four-word shingles."""
    return near_sets.near_groups(_table(spark, folder, "documents"), length=4, percent=85)


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those of its label with a cosine of 0.98 or more."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.AdditiveModel:
    """The quality model fitted on labelled documents outside fold 0."""
    return quality.train_quality(docs, _table(spark, folder, "labels").where(fold() != 0))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    docs = _table(spark, folder, "documents")
    scored = quality.score_quality(docs.select("doc_id", "text"), quality_model(spark, docs, folder))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier one."""
    return lines.dedup_lines(_table(spark, folder, "documents"))


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every conversation that no longer one contains."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding, with its error and that of all embeddings of its label."""
    table = _table(spark, folder, "embeddings")
    codebooks = vector_codes.fit_codebooks(table)
    coded = vector_codes.with_label_error(stored(vector_codes.encode_vectors(table, codebooks)))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that every document loses to 50-byte strings of earlier documents, and a digest of the rest."""
    kept = suffixes.remove_repeated_bytes(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Links between the tokens of every document under a byte-level and a piece vocabulary."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(vocabularies, "byte_bpe_50k.json"), os.path.join(vocabularies, "piece_bpe_32k.model")
    return alignment.summarise(*alignment.align(_table(spark, folder, "documents"), *paths))
