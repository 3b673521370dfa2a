"""The document schema shared by all operators: an integer ``doc_id`` and a string ``text``.

Null text is treated as empty, and invalid UTF-8 bytes are replaced on decoding. Ids should be unique, but this
is not required: a *document* is identified by its nullable id together with its text. Operators select only the
columns they read, so additional columns may have any name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def document_key() -> Column:
    """Build the ``document`` key: a struct of the id and a text hash that distinguishes rows sharing an id."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    )


def id_order() -> list[Column]:
    """Return sort keys that order ``document`` by ascending id, with null ids last."""
    return [F.col("document.doc_id").isNull().alias("unnamed"), F.col("document")]


def digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256, for use as a join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def has_words(text: Column) -> Column:
    """Check whether the text contains anything but ASCII whitespace, scanning only its leading characters."""
    return F.ltrim(text, F.lit(WHITESPACE)) != ""


def word_count(text: Column) -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per row."""
    sizes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    return documents.agg(F.sum(sizes)).first()[0] or 0


def select_documents_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the row of ``documents`` that matches the ``document`` key of each row in ``keys_df``.

    Input rows are deduplicated by id and text. Additional columns of ``keys_df`` are appended, replacing input
    columns of the same name.
    """
    extra_cols = [name for name in keys_df.columns if name != "document"]
    deduplicated = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    ).dropDuplicates(["document"])
    input_cols = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in extra_cols
    ]
    return deduplicated.join(keys_df, "document").select(*input_cols, *extra_cols)
