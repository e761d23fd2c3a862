"""Reading documents, in Spark and inside Arrow tasks."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trafficlens.session import scratch_folder

TEXT_BYTES_AT_ONCE = 8_000_000
ROW_BYTES = 100  # that a row takes besides its text


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The raw documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str | None]]]:
    """Ids (first column) and texts (second column) of a task's rows, a bounded amount of text at a time."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            held += len(texts[-1] or "") + ROW_BYTES
            if held >= TEXT_BYTES_AT_ONCE:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def stored(frame: DataFrame, purpose: str, group_rows: int | None = None) -> DataFrame:
    """``frame`` written as Parquet below the shared checkpoint folder and read again.

    Later steps read columns from files that survive a lost executor, and start a fresh plan. A task reads up to a
    row group at once, so frames with very large rows need groups of few rows (``group_rows``).
    """
    path = os.path.join(scratch_folder(frame.sparkSession, purpose), uuid.uuid4().hex[:8])
    options = {} if group_rows is None else {"parquet.block.row.count.limit": group_rows}
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
