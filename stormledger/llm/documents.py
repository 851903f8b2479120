"""Helpers for keying documents and attaching results to them without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

DOCUMENT_KEY_COLUMNS = ("doc_rank", "text_hash")
_NULL_ID_RANK = 2**63 - 1


def document_key() -> list[Column]:
    """Return a non-null composite key that distinguishes different texts with the same id. Null ids sort last."""
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_RANK))
    return [rank.alias("doc_rank"), F.xxhash64("text").alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_attributes(
    docs: DataFrame, attributes_df: DataFrame, output_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``attributes_df`` on ``document_key``, adding the matching row as a struct column named ``output_col``."""
    struct_df = attributes_df.select(F.struct("*").alias(output_col))
    return docs.join(
        struct_df,
        [
            key_expr == F.col(output_col)[key]
            for key, key_expr in zip(DOCUMENT_KEY_COLUMNS, document_key())
        ],
        how,
    )


def with_updated_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``new_text`` is not null, and update ``n_chars`` if it is a numeric column."""
    updates = {"text": F.coalesce(new_text, F.col("text"))}
    if "n_chars" in docs.columns and isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        updates["n_chars"] = F.coalesce(
            F.length(new_text).cast(docs.schema["n_chars"].dataType), F.col("n_chars")
        )
    return docs.withColumns(updates)
