"""Join keys and deduplication for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fields are nullable to match the schema of a materialized key. Joining on mismatched types would add a shuffle.
KEY_TYPE = "struct<no_id: boolean, doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Return a compact, non-null join key that is equal for rows with the same `doc_id` and `text`.

    Keys sort by id (nulls last), then by a hash of the text.
    """
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(KEY_TYPE)


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per key: the one whose columns, other than the key and `text`, sort first as JSON.

    The key is assumed to determine `text`. Duplicates are dropped before the shuffle, which a subsequent join on the
    key can reuse.
    """
    rank_col = unique_column_name(df, "copy")
    sort_key = F.expr(f"to_json(struct(true, * EXCEPT ({key_col}, text)))")
    ranked = df.withColumn(rank_col, sort_key).withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    )
    return ranked.where(F.col(rank_col) == 1).drop(rank_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
