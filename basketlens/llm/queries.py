"""The corpus operators applied to a folder of tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import fertility, katz, language, licenses, minhash, mixing, packing, repeats, simhash, token_shards, toxicity, vector_codes
from basketlens.llm.words import crc_remainder
from basketlens.session import work_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document."""
    groups = simhash.near_duplicate_groups(_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokenizer measures and verdict of each document.

    The environment variable TOKENIZER_DIR names the folder with the tokenizers' files.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = fertility.quality_verdicts(_documents(spark, data_dir), model)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select(*first, "n_tokens", "chars_per_token", "byte_share", "token_evenness")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprint of each document and of its edited copy."""
    return minhash.fingerprints_and_edits(_documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a quarter of them, by crc32 of doc_id, is held out from learning."""
    docs = _documents(spark, data_dir)
    held_out = crc_remainder("doc_id", 4) == 2
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def toxicity_machine(spark: SparkSession, data_dir: str) -> toxicity.Machine:
    """Machine trained on the labelled documents, but for a fifth of them that is held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(crc_remainder("doc_id", 5) != 0)
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.train(labels, texts=_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document."""
    found = toxicity.score(_documents(spark, data_dir), toxicity_machine(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int")
    return found.select("doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes of each document."""
    docs = _documents(spark, data_dir).select("doc_id", "source", mixing.n_words("text").alias("words"))
    mixed = mixing.copies(docs, "words", "source", "doc_id")
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack(_documents(spark, data_dir), with_text=False).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that repeat in the corpus."""
    found = repeats.remove_repeats(_documents(spark, data_dir))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("row.doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each document under a model of the others; a tenth, by crc32 of doc_id, is held out."""
    docs = _documents(spark, data_dir).withColumn("held_out", crc_remainder("doc_id", 10) == 0)
    return katz.score(docs, katz.train(docs.where("not held_out")), keep=("doc_id", "held_out"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families whose notices each document holds."""
    docs = _documents(spark, data_dir)
    return licenses.scan(docs, licenses.train(docs))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of each embedding, with its error and the errors of its label added up."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found, books = vector_codes.compress(vectors)
    found = found.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    of_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(vector_codes.digest_text(books).encode()).hexdigest()
    joined = found.join(of_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in files of token ids, and the crc32 of its ids, as read back from the files.

    The environment variable TOKENIZER_DIR names the folder with the tokenizers' files.
    """
    path = work_path(spark, "token_shards")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_shards.write(_documents(spark, data_dir), path, tokenizer, end_id=1, by_word=True)
    return token_shards.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
