"""JSON-lines records: schema inference, field inventory and quarantine.

Each line is parsed once into Spark's VARIANT type, which keeps the work
on the JVM side.  A line counts as a record when it is exactly one complete
JSON object, surrounding white space allowed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Kinds of JSON values in the order the inventory lists them.
JSON_KINDS: tuple[str, ...] = ("array", "boolean", "number", "object", "string")


_MEMBERS = "map<string, variant>"
_OBJECT_COLUMN = "_object"
_LINE_KEY, _END_KEY = "~line", "~end"
# Longer records than this may be beyond what a VARIANT holds.
_LARGE_RECORD = 16 * 1024 * 1024


def with_objects(lines: DataFrame, value: str = "value") -> DataFrame:
    """``lines`` with a VARIANT of each line in ``_object``; null unless it is one JSON object.

    The line is parsed as one member of a larger object with a closing member
    after it, so whatever follows the line's own object, a second one
    included, breaks the record.  Of repeated keys the last value counts.  A
    valid record too large for a VARIANT fails the job rather than vanish.
    """
    spark = lines.sparkSession
    wrapped = F.concat(F.lit(f'{{"{_LINE_KEY}":'), F.col(value), F.lit(f',"{_END_KEY}":0}}'))
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")  # read when the expression is analysed, below
    try:
        parsed = lines.withColumn("_record", F.try_parse_json(wrapped))
        parsed.schema
    finally:
        spark.conf.set(setting, before)
    members = F.col("_record").try_cast(_MEMBERS)
    only = F.array_sort(F.map_keys(members)) == F.array(F.lit(_END_KEY), F.lit(_LINE_KEY))
    line = members[_LINE_KEY]
    is_object = F.startswith(F.schema_of_variant(line), F.lit("OBJECT"))
    too_large = (F.col("_record").isNull() & (F.octet_length(value) > _LARGE_RECORD)
                 & F.json_object_keys(F.col(value)).isNotNull())
    found = F.when(too_large, F.raise_error(F.lit("JSON record too large to parse")).cast("variant")).when(
        only & is_object, line)
    return parsed.withColumn(_OBJECT_COLUMN, found).drop("_record")


def corrupt_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_no", "value")) -> DataFrame:
    """Lines that are not exactly one complete JSON object; empty and cut-off lines included."""
    return with_objects(lines).where(F.col(_OBJECT_COLUMN).isNull()).select(*keep)


def _kind(schema: Column) -> Column:
    return (
        F.when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "STRING", "string")
        .when(schema == "VOID", None)
        .otherwise("number")
    )


def field_inventory(lines: DataFrame) -> DataFrame:
    """One row per top-level key: field, n_lines, n_null and kinds.

    ``n_lines`` counts objects holding the key (JSON null included),
    ``n_null`` those where it is null, and ``kinds`` lists the distinct kinds
    of its non-null values in the order of ``JSON_KINDS``.
    """
    objects = with_objects(lines).select(F.col(_OBJECT_COLUMN).alias("obj")).where(F.col("obj").isNotNull())
    entries = objects.select(F.explode(F.expr("cast(obj as map<string, variant>)")).alias("field", "v"))
    kinds = entries.select("field", _kind(F.schema_of_variant("v")).alias("kind"))
    summary = kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind").isNull()).cast("bigint").alias("n_null"),
        F.collect_set("kind").alias("_kinds"),
    )
    order = F.array(*[F.lit(k) for k in JSON_KINDS])
    return summary.select(
        "field",
        "n_lines",
        "n_null",
        F.filter(order, lambda k: F.array_contains(F.col("_kinds"), k)).alias("kinds"),
    )


_OBJECT = re.compile(r"\bOBJECT<")


def _spark_type(variant_type: str | None) -> DataType | None:
    """The Spark type for a merged VARIANT type name, or None to keep VARIANT.

    Nested objects become structs and JSON nulls strings; a nested field
    name the DDL reader cannot take leaves that column as VARIANT.
    """
    if not variant_type or variant_type == "VARIANT":
        return None
    ddl = re.sub(r"\bVOID\b", "STRING", _OBJECT.sub("STRUCT<", variant_type))
    try:
        return DataType.fromDDL(ddl)
    except Exception:
        return None


def infer_fields(lines: DataFrame, value: str = "value") -> list[tuple[str, DataType | None]]:
    """Top-level keys of the JSON-object lines with a merged type for each.

    Two small jobs: the distinct keys (as many as the schema has fields),
    then one aggregation that merges each key's value types over all lines.
    """
    members = (with_objects(lines, value).select(F.col(_OBJECT_COLUMN).cast(_MEMBERS).alias("_m"))
               .where(F.col("_m").isNotNull()))
    keys = [r[0] for r in members.select(F.explode(F.map_keys("_m"))).distinct().orderBy(F.col("col")).collect()]
    if not keys:
        return []
    merged = members.agg(*[F.schema_of_variant_agg(F.col("_m")[k]) for k in keys]).first()
    return [(k, _spark_type(merged[i])) for i, k in enumerate(keys)]


def json_scan(lines: DataFrame, keep: tuple[str, ...] = ("line_no",),
              fields: list[tuple[str, DataType | None]] | None = None) -> DataFrame:
    """Records of JSON-object lines, one column per top-level key.

    Types are inferred from all lines (``infer_fields``); a key whose values
    disagree in kind stays VARIANT, and a value that does not fit its
    column's type reads as null.  Keys are matched exactly, whatever
    characters they hold.  Lines that are not one JSON object give no row.
    """
    chosen = fields if fields is not None else infer_fields(lines)
    members = (with_objects(lines).select(*keep, F.col(_OBJECT_COLUMN).cast(_MEMBERS).alias("_m"))
               .where(F.col("_m").isNotNull()))
    columns = []
    for key, spark_type in chosen:
        member = F.col("_m")[key]
        columns.append((member if spark_type is None else member.try_cast(spark_type)).alias(key))
    return members.select(*keep, *columns)


def json_files_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines files with Spark's JSON reader and inferred schema."""
    return spark.read.json(path)
