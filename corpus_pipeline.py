"""Pipeline that converts raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, size, struct

from platewatch.llm import bpe, pii
from platewatch.llm.jaccard_join import JaccardJoin
from platewatch.llm.mixing import mix_sources
from platewatch.llm.quality import fit_references, evaluate_quality
from platewatch.llm.queries import MIX_CONFIG, tokenizer_path
from platewatch.runtime import materialize_as_table
from platewatch.session import build_session
from platewatch.sources.tables import read_table_with_inferred_schema


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, empty, too short, repetitive or unlike natural language."""
    packed_df = docs.select("text", struct("*").alias("row"))
    return (
        evaluate_quality(packed_df, fit_references(docs)).filter("kept").select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity over five-word shingles.

    Keeps the lowest id in each cluster. Exact duplicate rows are reduced to one.
    """
    return JaccardJoin(docs, width=5, similarity=0.8).deduplicated()


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the change in length. No rows are dropped."""
    redacted_df = pii.redact(
        docs.select("text", struct("*").alias("row")), pii.default_span_model(spark)
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars",
            expr("row.n_chars + coalesce(length(text) - length(row.text), 0)"),
        )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Copies keep their ``doc_id``."""
    return mix_sources(docs, **MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids``, the token count and the SHA-256 hash of the decoded text.

    Null text produces no tokens.
    """
    encoded_df = bpe.round_trip(docs, tokenizer_path("word_bpe_49k.json"))
    summary_cols = {
        "n_tokens": size("token_ids").cast("bigint"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_cols).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_target_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into the token ids of a training mix."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
