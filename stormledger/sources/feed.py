"""Parse the JSON bodies of outage feed responses.

The schema declares each attribute as a variant. This preserves information that a typed read loses:
whether an attribute was missing or null, and whether it was sent as a number or a string.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stormledger.functions.clock import from_epoch_seconds
from stormledger.schemas import FEED_ATTRIBUTES, REQUIRED_ATTRIBUTES

HTTP_OK = 200

MAPPED_ATTRIBUTES = (
    "struct<" + ", ".join(f"{name}: variant" for name in FEED_ATTRIBUTES) + ">"
)
ALL_ATTRIBUTES = "map<string, variant>"

# The key is random so that a response body cannot close the envelope or spoof its trailing sentinel.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_OPENING = f'{{"{_SENTINEL_KEY}":['
_CLOSING = f',{{"{_SENTINEL_KEY}":true}}]}}'
_ENVELOPE_SCHEMA = """struct<
    {seal}: array<struct<
        {seal}: boolean,
        error: variant,
        features: array<struct<attributes: {attributes}, geometry: struct<x: variant, y: variant>>>>>,
    unreadable: string>"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_ESCAPED_LETTER = r"\\u00[4-7]"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def read_landed_bodies(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, feed_id: int = 0
) -> DataFrame:
    """Read a directory with one JSON body per file as one feed's responses; pass ``spark.read`` or ``spark.readStream``.

    Each file is treated as an HTTP 200 response received at its modification time, with millisecond precision.
    Its path is stored in ``file``, which breaks ties between files with the same timestamp.
    """
    landed_at = from_epoch_seconds(
        "unix_millis(_metadata.file_modification_time) * 0.001"
    )
    return reader.text(landing_dir, wholetext=True).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "response_id"
        ),
        F.lit(feed_id).cast("bigint").alias("feed_id"),
        landed_at.alias("polled_at"),
        landed_at.alias("landed_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("file"),
    )


def with_documents(
    responses: DataFrame, body_sql: str = "body", attributes: str = MAPPED_ATTRIBUTES
) -> DataFrame:
    """Add ``document``: the parsed body if the status is 200 and the body is a single well-formed object, else null.

    Spark's JSON parsers stop after the first value, so the body is wrapped in an envelope that is only
    valid when there is no trailing content. The variant parser accepts values of any shape but
    rejects duplicate keys; those bodies fall back to ``from_json``, which keeps the last occurrence.
    """
    schema = _ENVELOPE_SCHEMA.format(seal=_SENTINEL_KEY, attributes=attributes)
    wrapped_sql = f"IF(http_status = {HTTP_OK}, concat('{_OPENING}', {body_sql}, '{_CLOSING}'), NULL) AS wrapped"
    envelope = F.coalesce(
        F.try_variant_get(F.try_parse_json("wrapped"), "$", schema),
        F.from_json("wrapped", schema, _STRICT_JSON_OPTIONS),
    )
    is_valid_envelope = f"unreadable IS NULL AND size({_SENTINEL_KEY}) = 2 AND get({_SENTINEL_KEY}, 1).{_SENTINEL_KEY}"
    document_sql = f"IF({is_valid_envelope}, get({_SENTINEL_KEY}, 0), NULL) AS document"
    # Use a generator to parse once per row; the optimizer would inline a plain column into downstream filters.
    parsed = responses.selectExpr("*", wrapped_sql).select(
        "*", F.inline_outer(F.array(envelope))
    )
    return parsed.selectExpr(*responses.columns, document_sql)


def _json_key_pattern(key: str) -> str:
    """Build a regex for a JSON key in which any letter may be written as a Unicode escape."""
    return "".join(rf"(?:{letter}|\\u(?i:{ord(letter):04x}))" for letter in key)


def quote_text_attributes_sql() -> str:
    """Return SQL that quotes numeric values of string attributes in the body, so ``12.70`` is preserved verbatim."""
    string_attributes = [
        name for name, data_type in FEED_ATTRIBUTES.items() if data_type == "string"
    ]

    def quote_sql(keys: Iterable[str]) -> str:
        return rf"""regexp_replace(body, r'("(?:{"|".join(keys)})"\s*:\s*)({_JSON_NUMBER})', '$1"$2"')"""

    # The escape-aware regex more than doubles the runtime, so only apply it to bodies with an escaped letter.
    return f"IF(body RLIKE r'{_ESCAPED_LETTER}', {quote_sql(map(_json_key_pattern, string_attributes))}, {quote_sql(string_attributes)})"


def is_sent(attribute: str) -> str:
    """Return a SQL predicate for whether any feature in ``document`` has the attribute, even with a null value."""
    return f"exists(document.features, feature -> feature.attributes.{attribute} IS NOT NULL)"


def classify_response() -> Column:
    """Return a column with ``ok`` for a loadable response, or else the first rejection reason."""
    return F.expr(f"""CASE WHEN http_status IS DISTINCT FROM {HTTP_OK} THEN 'http_error'
                 WHEN document IS NULL THEN 'malformed'
                 WHEN document.features IS NULL AND document.error IS NOT NULL THEN 'service_error'
                 WHEN document.features IS NULL OR size(document.features) = 0 THEN 'empty'
                 WHEN {" AND ".join(map(is_sent, REQUIRED_ATTRIBUTES))} THEN 'ok'
                 ELSE 'missing_required' END""")


def json_type_sql(value: str) -> str:
    """Return SQL for the JSON type name of a variant."""
    return f"""CASE substring_index(schema_of_variant({value}), '<', 1)
                    WHEN 'VOID' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'STRING' THEN 'string'
                    WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


def _cast_variant_sql(value: str, data_type: str) -> str:
    """Return SQL that casts a variant to a string or numeric ``data_type``. Casting via JSON rejects quoted numbers."""
    if data_type == "string":
        return f"CAST({value} AS string)"
    json_cast = f"try_cast(to_json({value}) AS {data_type})"
    if data_type == "double":
        return json_cast
    is_integral_double = (
        f"schema_of_variant({value}) = 'DOUBLE' AND try_cast({value} AS double) % 1 = 0"
    )
    return f"coalesce({json_cast}, IF({is_integral_double}, try_cast({value} AS {data_type}), NULL))"


def _coordinate_sql(axis: str) -> str:
    """Return SQL for a coordinate. Non-numeric values become NaN to distinguish them from missing ones."""
    value = f"feature.geometry.{axis}"
    number = f"coalesce({_cast_variant_sql(value, 'double')}, double('nan'))"
    return f"IF({value} IS NULL OR is_variant_null({value}), NULL, {number}) AS {axis}"


def explode_features(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per feature with ``passthrough_columns``, ``feature_index``, lowercase attribute columns and ``geometry``."""
    return documents.selectExpr(
        *passthrough_columns,
        "posexplode(document.features) AS (feature_index, feature)",
    ).selectExpr(
        *passthrough_columns,
        "feature_index",
        *(
            _cast_variant_sql(f"feature.attributes.{name}", data_type)
            + f" AS {name.lower()}"
            for name, data_type in FEED_ATTRIBUTES.items()
        ),
        f"struct({_coordinate_sql('x')}, {_coordinate_sql('y')}) AS geometry",
    )
