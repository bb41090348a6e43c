"""Read product documents from the web collector: UTF-8 JSON files, each with a single array."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starmart.model import DOCUMENT_FIELDS, ENTRY_FIELDS, NOTE_FILES
from starmart.sources.folders import is_archive, with_record_lineage, read_whole_files
from starmart.sources.scratch import ScratchDir, resolve_output_dir
from starmart.sources.tables import read_table

DOCUMENTS_TYPE = ArrayType(StructType(list(DOCUMENT_FIELDS)))

# Spark coerces numbers and objects in string fields. Variants keep the JSON type for validation.
_LENIENT_DOCUMENTS_SCHEMA = DOCUMENTS_TYPE.simpleString().replace("string", "variant")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def read_note_files(spark: SparkSession, path: str, scratch: ScratchDir) -> DataFrame:
    """Read a JSON file, directory or Parquet archive as ``file_id``, ``file_path`` and ``content``.

    For a directory, path order is treated as delivery order.
    """
    if is_archive(path):
        archive = spark.read.schema(NOTE_FILES.schema).parquet(str(path))
        return archive.selectExpr("file_id", "string(NULL) AS file_path", "content")
    return read_whole_files(spark, path, scratch)


def read_note_lines(spark: SparkSession, path: str, scratch: ScratchDir) -> DataFrame:
    """Read JSON Lines files, which unlike JSON arrays can be split across tasks.

    Each line gets a ``record_no`` and is wrapped in an array so that it parses like a whole file.
    """
    lines = spark.read.text(str(path), recursiveFileLookup=True).filter(
        "trim(value) != ''"
    )
    return with_record_lineage(lines, scratch).selectExpr(
        "file_id", "file_path", "record_no", "'[' || value || ']' AS content"
    )


def parse_note_files(files: DataFrame) -> DataFrame:
    """Add ``documents``, which is null unless ``content`` is exactly one array of documents.

    Spark ignores anything after the first JSON value and accepts a single object as an array.
    Wrapping the content in an envelope with a trailing sentinel detects both cases. The envelope
    key and sentinel use a random name, so the content cannot close and reopen the envelope.
    """
    key = f"arrays_{uuid.uuid4().hex}"
    prefix = F.lit(f'{{"{key}":[')
    sentinel = F.lit(f',[{{"product_name":"{key}"}}]]}}')
    wrapped_json = F.concat(prefix, F.try_validate_utf8("content"), sentinel)
    envelope_schema = f"{key} array<{_LENIENT_DOCUMENTS_SCHEMA}>, fault string"
    return (
        files.withColumn(
            "parsed", F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "documents", F.when(_is_well_formed(key), F.expr(f"parsed.{key}[0]"))
        )
        .withColumn("documents", F.col("documents").cast(DOCUMENTS_TYPE))
        .drop("parsed")
    )


def _is_well_formed(envelope_key: str) -> Column:
    def is_string_or_null(field: str) -> str:
        return f"({field} IS NULL OR schema_of_variant({field}) IN ('STRING', 'VOID'))"

    valid_entry_sql = " AND ".join(
        is_string_or_null(f"entry.{name}") for name in ENTRY_FIELDS
    )
    return F.expr(f"""
        parsed.fault IS NULL AND size(parsed.{envelope_key}) = 2
        AND try_cast(get(get(parsed.{envelope_key}, 1), 0).product_name AS string) = '{envelope_key}'
        AND forall(get(parsed.{envelope_key}, 0), document ->
            document IS NOT NULL AND {is_string_or_null("document.product_name")}
            AND coalesce(forall(document.recommendations, entry -> {valid_entry_sql}), true))
    """)


def land_note_files(files: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse files once into ``output_dir``; return their documents and the malformed files.

    Documents have a 1-based ``document_no`` within each file. Malformed files are quarantined, with
    their content, in the ``status=unreadable`` partition.
    """
    lineage_cols = [name for name in files.columns if name != "content"]
    parsed = parse_note_files(files).selectExpr(
        *lineage_cols,
        "documents",
        "if(documents IS NULL, make_valid_utf8(content), NULL) AS content",
        "if(documents IS NULL, 'unreadable', 'read') AS status",
    )
    parsed.write.partitionBy("status").parquet(output_dir)
    landed = files.sparkSession.read.schema(parsed.schema).parquet(output_dir)
    documents = (
        landed.filter("status = 'read'")
        .selectExpr(*lineage_cols, "posexplode(documents) AS (position, document)")
        .selectExpr(*lineage_cols, "position + 1 AS document_no", "document.*")
    )
    return documents, landed.filter("status = 'unreadable'").select(
        *lineage_cols, "content"
    )


def explode_entries(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode documents into one row per entry, with its fields and a 1-based ``entry_no``.

    With ``keep_empty``, a document without entries produces one row with ``entry_no`` 0.
    """
    parent_cols = [name for name in documents.columns if name != "recommendations"]
    explode = "posexplode_outer" if keep_empty else "posexplode"
    entries = documents.selectExpr(
        *parent_cols, f"{explode}(recommendations) AS (position, entry)"
    )
    return entries.selectExpr(
        *parent_cols, "coalesce(position + 1, 0) AS entry_no", "entry.*"
    )


def note_json_scan(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Land the archived JSON files and return flattened, untrimmed entries with their positions."""
    files = read_table(spark, source, NOTE_FILES)
    documents, _ = land_note_files(files, resolve_output_dir(spark, target))
    return explode_entries(documents, keep_empty=True).select(
        "file_id",
        "document_no",
        "entry_no",
        "product_key",
        "product_name",
        *ENTRY_FIELDS,
    )
