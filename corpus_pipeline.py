"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.  ``run`` writes each result as
Parquet in the shared folder named by ``spark.checkpoint.dir`` and reads it again for the next stage, so a
lost executor costs at most the stage at work.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import mixing, packing, queries, repeats, simhash, toxicity
from basketlens.session import work_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the machine trained on the labelled ones calls toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_machine(spark, data_dir))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 400 bytes or more that occur at several places; characters cut in half go too, and null texts become empty."""
    found = repeats.remove_repeats(docs)
    text = repeats.readable("kept")
    length = F.when(F.col("n_spans") == 0, F.col("row.n_chars")).otherwise(F.length("_text").cast("long"))
    found = found.withColumn("_text", text)
    changed = {"text": F.col("_text"), "n_chars": length}
    return found.select(*[(changed[c] if c in changed else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources get shares of words by the weights 1, 2, 3 in turn."""
    found = mixing.copies(docs.withColumn("_words", mixing.n_words("text")), "_words", "source", "doc_id")
    return found.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*[f"row.`{c}`" for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of permitted lengths, with the documents that each holds."""
    return packing.sequences(packing.pack(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
