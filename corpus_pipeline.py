"""Clean a document table and encode it, stage by stage.

Every stage takes (spark, docs, root) and returns a frame that is written as Parquet and
read again as the next stage's documents.  ``root`` holds the labels and the benchmark.
All stages but the last keep the columns of the documents.  A row without an id passes
the filters; repeated rows of one document are one document to the near-duplicate stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm import byte_pairs, decontaminate, near_duplicates, secrets, string_kernel
from voltline.session import read_table, saved


def packed(docs: DataFrame) -> DataFrame:
    """Id, text and all other columns in one, so that no column of an operator can clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))


def unpacked(frame: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents again."""
    return frame.select(*(c if c in ("doc_id", "text") else F.col(f"others.`{c}`").alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the documents that the toxicity model rejects; it learns from all labelled ones."""
    model = string_kernel.learn_toxicity(string_kernel.labelled_texts(docs, read_table(spark, root, "labels")))
    return unpacked(string_kernel.score_toxicity(packed(docs), model).where(F.col("toxicity") < 0.5), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates (five-word shingles, 80% alike)."""
    groups = near_duplicates.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.where(F.col("doc_id").isNotNull()).join(groups, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the documents that hold benchmark passages."""
    found = decontaminate.contamination(packed(docs), read_table(spark, root, "benchmark"))
    return unpacked(found.where(~F.col("contaminated")), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials by a mark and count the characters again."""
    found = unpacked(secrets.redact(secrets.find_secrets(packed(docs), secrets.secret_model(docs))), docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts, check that decoding gives them back, and return the token ids."""
    ranks = byte_pairs.read_ranks()
    found = byte_pairs.decode_texts(byte_pairs.encode_texts(docs.select("doc_id", "text", "lang", "source"), ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return found.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        "token_ids", same.alias("round_trip"))


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("decontamination", drop_contaminated),
          ("secrets", redact_secrets), ("byte_pairs", encode)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, root), name)
    return docs
