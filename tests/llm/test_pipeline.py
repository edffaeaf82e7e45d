"""Test that each pipeline stage applies its transformation and handles edge-case rows and empty tables."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from platewatch.llm import queries
from platewatch.runtime import materialize_as_table, run_concurrently
from tests.llm.samples import words
from tests.llm.test_jaccard_join import components, build_shingles
from tests.llm.test_pii import find_base_spans


def test_each_stage_transforms_previous_stage_output(
    spark, sample_dir, sample_rows, documents
):
    rows_with_nulls = [
        {**sample_rows[-1 - i], name: None} for i, name in enumerate(documents.columns)
    ]
    input_df = spark.createDataFrame(
        pa.Table.from_pylist([*sample_rows[:400], sample_rows[0], *rows_with_nulls])
    )
    docs = input_df.selectExpr("*", "1 AS kept", "2 AS row", "3 AS spans", "4 AS size")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize_as_table(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_dtypes or stage is corpus_pipeline.encode_tokens
        outputs.append(
            docs.filter("doc_id IS NOT NULL").toArrow().sort_by("doc_id").to_pylist()
        )
    filtered, deduplicated, redacted, mixed, encoded = outputs

    assert 280 < len(filtered) < 370 and all(
        len(words(row["text"])) >= 20 for row in filtered
    )
    clusters = components([build_shingles(row["text"], 5) for row in filtered], 0.8)
    assert (
        deduplicated
        == [row for i, row in enumerate(filtered) if clusters[i][1] == i]
        != filtered
    )

    changed = [
        (before, after)
        for before, after in zip(deduplicated, redacted, strict=True)
        if before != after
    ]
    assert changed and all(
        find_base_spans(before["text"]) or "token" in before["text"]
        for before, _ in changed
    )
    assert all(after["n_chars"] == len(after["text"]) for _, after in changed)
    assert not any(find_base_spans(row["text"]) for row in redacted)

    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}
    word_counts = [
        sum(len(words(row["text"])) for row in rows) for rows in (redacted, mixed)
    ]
    assert 1.45 < word_counts[1] / word_counts[0] < 1.55

    tokenizer = Tokenizer.from_file(queries.tokenizer_path("word_bpe_49k.json"))
    expected = tokenizer.encode_batch_fast(
        [row["text"] for row in mixed], add_special_tokens=False
    )
    assert [row["token_ids"] for row in encoded] == [
        encoding.ids for encoding in expected
    ]


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    all_queries = (
        queries.token_counts,
        queries.token_file_index,
        queries.bpe_round_trip,
        queries.source_mix,
        queries.nearest_embeddings,
        queries.quality_verdicts,
        queries.personal_data_spans,
        queries.language_predictions,
    )
    counts = run_concurrently(
        spark,
        *(
            partial(lambda query: query(spark, str(tmp_path)).count(), q)
            for q in all_queries
        ),
    )
    assert counts == [0] * len(all_queries)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
