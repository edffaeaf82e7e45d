"""Batch file processing with per-file failure isolation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from platewatch.sources.plain_csv import UnreadableFileError

logger = logging.getLogger(__name__)

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def in_batches(names: Sequence[str], batch_size: int | None) -> Iterator[Sequence[str]]:
    """Split names into batches of ``batch_size``, preserving order. A size of None yields a single batch."""
    return batched(names, max(len(names), 1) if batch_size is None else batch_size)


def isolate_failures(
    names: Sequence[str], action: Callable[[Sequence[str]], object]
) -> dict[str, str]:
    """Apply an idempotent ``action`` to the named files and return the error message for each file that fails.

    All files are first tried as one batch. A failed batch is bisected recursively to isolate the failing files.
    """
    try:
        if names:
            action(names)
        return {}
    except (*SPARK_ERRORS, UnreadableFileError) as error:
        if len(names) == 1:
            logger.warning("%s failed", names[0], exc_info=True)
            return {names[0]: str(error)}
    middle = len(names) // 2
    return isolate_failures(names[:middle], action) | isolate_failures(
        names[middle:], action
    )
