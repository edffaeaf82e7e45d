"""Read and write token files: one concatenated token id array with Elias-Fano encoded document boundaries.

The array is split at document boundaries into segments of a few megabytes. The output directory holds two Parquet
tables, so it works on any Hadoop file system and task retries leave no partial files.

``segments`` has one row per segment:
    ``ids``            token ids as little-endian unsigned integers of ``id_bytes`` bytes (2 if they fit, else 4)
    ``boundaries``     each document's start offset in ``ids``, plus the final end offset (see ``elias_fano``)
    ``doc_ids``        the segment's document ids in order, from ``first_doc`` to ``last_doc``
    ``part``, ``start_in_part``, ``n_ids``  the segment's range partition, offset within it and token count

``parts`` has one row per range partition, with its global offset in ``part_start``. It is written last, so a directory
without it is an incomplete write.
"""

from __future__ import annotations

import os
import re
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache, partial
from itertools import batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, exists, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platewatch.functions.sql import aliased_columns
from platewatch.llm.chunks import ChunkCache, word_cuts
from platewatch.llm.elias_fano import EliasFano
from platewatch.llm.ragged import RaggedArray
from platewatch.llm.tasks import Columns, quoted_col, map_batches, sanitize_text
from platewatch.llm.vocabularies import ByteLevelVocabulary, broadcast_file

SEGMENTS_SCHEMA = (
    "part int, start_in_part bigint, n_ids bigint, first_doc bigint, last_doc bigint, doc_ids array<bigint>, "
    "boundaries binary, id_bytes int, ids binary"
)
PARTS_SCHEMA = "part int, part_start bigint"

# Rows are several megabytes each, so the writer must check its size after every row and flush row groups early.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}
_CHUNKS_PER_CALL = 200
# Matches chunks that the pre-tokenizer would not split any further.
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")


class _HuggingFaceEncoder:
    """Encodes chunks with the ``tokenizers`` library.

    Pre-tokenization dominates the library's run time, so single-word chunks bypass the regex split. They are encoded
    in batches, joined into one string by a separator that appears in no merge rule.
    """

    def __init__(self, content: bytes) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        merge_chars = set(
            "".join(token for token in self._unsplit.get_vocab() if len(token) > 1)
        )
        self._separator = next(
            c
            for c in map(chr, range(32))
            if self._unsplit.encode(c).tokens[0] not in merge_chars
        )
        (self._separator_id,) = self._unsplit.encode(self._separator).ids

    def _lone_words(self, words: Iterable[str]) -> RaggedArray:
        texts = (
            self._separator.join((*batch, ""))
            for batch in batched(words, _CHUNKS_PER_CALL)
        )
        token_ids = RaggedArray.from_lists(
            [self._unsplit.encode_batch_fast([text])[0].ids for text in texts]
        ).values
        is_separator = token_ids == self._separator_id
        return RaggedArray.from_lengths(
            token_ids[~is_separator],
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
        )

    def _other_chunks(self, chunks: Iterable[str]) -> RaggedArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return RaggedArray.from_lists(
            [
                encoding.ids
                for batch in batched(chunks, _CHUNKS_PER_CALL)
                for encoding in encode(batch)
            ]
        )

    def __call__(self, chunks: list[str]) -> RaggedArray:
        is_word = np.fromiter(
            map(_SINGLE_WORD_PATTERN.fullmatch, chunks), bool, len(chunks)
        )
        word_tokens = self._lone_words(compress(chunks, is_word))
        other_tokens = self._other_chunks(compress(chunks, ~is_word))
        return word_tokens.followed_by(other_tokens).take(
            np.where(is_word, is_word.cumsum(), len(word_tokens) + (~is_word).cumsum())
            - 1
        )


@lru_cache(maxsize=1)
def _get_encoder(content: bytes) -> ChunkCache:
    """Return the text encoder, cached per worker across tasks."""
    return ChunkCache(word_cuts, _HuggingFaceEncoder(content))


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each full text, append ``end_id``, and write the token ids to the new directory ``path``.

    Documents are sorted by ascending integer id, nulls last. Rows with duplicate ids are all written, ordered by a hash
    of their text. A null or empty text produces only ``end_id``. The sort is the only shuffle of the documents.
    """
    spark = docs_df.sparkSession
    tokenizer_broadcast = broadcast_file(spark, tokenizer_path)
    vocabulary = ByteLevelVocabulary(tokenizer_broadcast.value)
    if not vocabulary.is_lossless:
        raise ValueError(
            "token files need a byte-level tokenizer that leaves the text as it is"
        )
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} is no token id")
    id_bytes = 2 if max(vocabulary.size - 1, end_id) < 2**16 else 4

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode_texts = _get_encoder(tokenizer_broadcast.value)
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            encoded = encode_texts(batch["text"])
            doc_ids = batch["doc_id"]
            token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
                f"<u{id_bytes}"
            )
            boundaries = EliasFano.encode(encoded.offsets + np.arange(len(encoded) + 1))
            metadata = (
                partition_id,
                offset,
                len(token_ids),
                pc.min(doc_ids).as_py(),
                pc.max(doc_ids).as_py(),
                doc_ids.to_pylist(),
            )
            yield [
                [value]
                for value in (
                    *metadata,
                    boundaries.to_bytes(),
                    id_bytes,
                    token_ids.tobytes(),
                )
            ]
            offset += len(token_ids)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts_df = docs_df.select(
        quoted_col(id_col).cast("bigint").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_batches(sorted_df, encode_segments, SEGMENTS_SCHEMA).write.options(
        **_LARGE_ROW_WRITE_OPTIONS
    ).parquet(f"{path}/segments")

    part_sizes_df = (
        spark.read.schema(SEGMENTS_SCHEMA)
        .parquet(f"{path}/segments")
        .groupBy("part")
        .agg(*aliased_columns(size="sum(n_ids)"))
    )
    part_sizes_df.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size AS part_start"
    ).write.parquet(f"{path}/parts")


def _slice_documents(segment: dict, start: int, stop: int, packed: bool) -> Columns:
    """Return the output columns for the documents at positions ``start`` to ``stop - 1`` in a segment."""
    offsets = EliasFano.from_bytes(segment["boundaries"]).select(start, stop + 1)
    values = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")[
        offsets[0] : offsets[-1]
    ]
    ids = RaggedArray(
        values.astype("<u4" if packed else np.int32), offsets - offsets[0]
    )
    global_offsets = segment["part_start"] + segment["start_in_part"] + offsets[:-1]
    return (
        segment["doc_ids"][start:stop],
        global_offsets,
        ids.lengths,
        ids.to_binary("<u4") if packed else ids.to_lists(),
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``token_ids`` for each document.

    Pass a small set of ``doc_ids`` to read only those documents. The scan skips row groups outside their id range, and
    each document is located with two Elias-Fano select operations. With ``packed``, ``token_ids`` is a binary column
    of little-endian 32-bit integers instead of an array.
    """
    segments_df = spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        range_filter = f"last_doc >= {min(requested_ids, default=0)} AND first_doc <= {max(requested_ids, default=0)}"
        segments_df = segments_df.filter(range_filter).filter(
            exists("doc_ids", lambda doc_id: doc_id.isin(list(requested_ids)))
        )

    def extract_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            segment_doc_ids = segment["doc_ids"]
            if requested_ids is None:
                yield _slice_documents(segment, 0, len(segment_doc_ids), packed)
            else:
                yield from (
                    _slice_documents(segment, i, i + 1, packed)
                    for i, doc_id in enumerate(segment_doc_ids)
                    if doc_id in requested_ids
                )

    # Small enough to broadcast: one row per write task.
    parts_df = broadcast(spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts"))
    schema_ddl = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        segments_df.join(parts_df, "part"), extract_documents, schema_ddl
    )
