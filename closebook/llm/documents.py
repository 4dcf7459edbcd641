"""Naming a document, and keeping its columns apart from an operator's own."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """A short value named ``document`` that tells documents apart and orders them by id.

    It is never null, and differs between rows that share an id but not a text.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("version"),
    ).alias("document")


def choose_document_key(docs: DataFrame) -> Column:
    """The id alone if every document has one of its own, else ``identity``. Reads the ids now."""
    doc_id = col("doc_id").cast("long").alias("document")
    unclear = (
        docs.groupBy(doc_id).count().filter(isnull("document") | (col("count") > 1))
    )
    return doc_id if unclear.isEmpty() else document_key()


def wrap_rows(
    docs: DataFrame, document: Column | None = None, **computed: Column
) -> DataFrame:
    """Each ``document`` with all its columns inside ``row``, where no name can clash with them."""
    named = (column.alias(name) for name, column in computed.items())
    document = document_key() if document is None else document
    return docs.select(document, struct("*").alias("row"), *named)


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """The columns inside ``row``, with ``results`` replacing them or following them."""
    unused = {name.lower(): column.alias(name) for name, column in results.items()}
    columns = [
        unused.pop(name.lower(), col("row")[name].alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*columns, *unused.values())


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else. Pure ASCII takes the much faster ``lower``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _CAPITALS, _CAPITALS.lower())
    )
