"""Queries that run each operator over a full table in a corpus directory, called as ``query(spark, data_dir)``.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``) and ``embeddings.parquet``
(``vec_id``, ``embedding``). Large outputs, such as token IDs, are reported as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from platewatch.llm import bpe, pii
from platewatch.llm.jaccard_join import JaccardJoin
from platewatch.llm.language import fit_profiles, identify_languages
from platewatch.llm.mixing import cyclic_weights, plan_mix
from platewatch.llm.quality import fit_references, evaluate_quality
from platewatch.llm.token_counts import count_tokens
from platewatch.llm.token_files import read_token_files, write_token_files
from platewatch.llm.vector_search import HashIndex
from platewatch.runtime import scratch_dir
from platewatch.sources.tables import read_table_with_inferred_schema

CONTEXT_TOKENS = 4096
# Source weights cycle through 5, 2 and 1. The total budget is 1.5x the corpus word count, with at most two copies of
# any document.
MIX_CONFIG = {"weigh": cyclic_weights((5, 2, 1)), "total_share": 1.5, "max_copies": 2}


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text", *columns
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag those that exceed a 4,096-token context window."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir),
        tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    path = output_dir or scratch_dir(spark, "token-files")
    write_token_files(
        _read_documents(spark, data_dir),
        path,
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=0,
    )
    tokens_df = read_token_files(spark, path, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token IDs and decoded text."""
    tokenizer_file = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return bpe.round_trip(
        _read_documents(spark, data_dir), tokenizer_file, packed=True
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(_read_documents(spark, data_dir, "source"), **MIX_CONFIG)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard similarity >= 0.9 on three-word shingles."""
    return JaccardJoin(
        _read_documents(spark, data_dir), width=3, similarity=0.9
    ).components()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding the embedding itself."""
    embeddings = read_table_with_inferred_schema(spark, data_dir, "embeddings")
    return HashIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using references fitted on the corpus."""
    docs = _read_documents(spark, data_dir, "lang")
    return evaluate_quality(docs, fit_references(docs)).drop("text", "lang")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:stop``, with per-type counts and a digest of its base spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')"

    return pii.find_personal_data(
        _read_documents(spark, data_dir), pii.default_span_model(spark)
    ).selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(spans, span -> span.base AND span.kind = '{pii_type}'))) AS n_{pii_type}"
            for pii_type in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans('filter(spans, span -> span.base)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training."""
    docs = _read_documents(spark, data_dir, "lang").selectExpr(
        "*", "crc32(STRING(doc_id)) % 3 = 1 AS held_out"
    )
    profiles = fit_profiles(docs.filter("NOT held_out"))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
