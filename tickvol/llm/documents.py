"""Shared helpers for reading document text, identifying documents and joining results to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    nullif,
    regexp_count,
    struct,
    xxhash64,
)

IDENTITY_COLUMNS = ["doc_key", "text_key"]

_NULL_ID_SENTINEL = 2**63 - 1
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(_WORD_PATTERN)).cast("long")


def is_held_out(doc_id: str, n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training.

    Folds are assigned by the id's CRC-32, so other tools can reproduce the split. Rows with a null
    id are held out.
    """
    return coalesce(crc32(col(doc_id).cast("string")) % n_folds == 0, lit(True))


def identity_columns() -> list[Column]:
    """Build the ``IDENTITY_COLUMNS``, which sort by ``doc_id`` (nulls last), then by text hash.

    The keys are never null and distinguish different texts even when ids are duplicated or missing.
    """
    doc_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), xxhash64(utf8("text")).alias("text_key")]


def key_to_doc_id(doc_key: str) -> Column:
    """Convert a document key back to its nullable ``doc_id``."""
    return nullif(col(doc_key), lit(_NULL_ID_SENTINEL))


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack each document into a ``row`` struct alongside ``columns`` to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_rows(packed: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing same-named fields."""
    fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return packed.select(
        *[col("row")[name].alias(name) for name in fields], *extra_columns
    )


def join_on_identity(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``results``, which must have at most one row per identity key."""
    extra_columns = [name for name in results.columns if name not in IDENTITY_COLUMNS]
    return unpack_rows(
        pack_rows(docs, *identity_columns()).join(results, IDENTITY_COLUMNS, "left"),
        extra_columns,
    )
