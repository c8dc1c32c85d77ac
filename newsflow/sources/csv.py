"""Read and write CSV files that round-trip losslessly and are compatible with other tools."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expr,
    from_json,
    min_by,
    size,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from newsflow.functions.times import parse_time
from newsflow.runtime import as_files, materialize_with_metrics
from newsflow.sources import files, local_folders
from newsflow.sources.csv_records import CsvRecords, fields_of

# Strings that pandas parses as missing values, in addition to the empty string.
NA_VALUES = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Escape quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace.
# charToEscapeQuoteEscaping would otherwise default to NUL, which strips NUL characters from strings.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"
# The parser allocates a new buffer per file, and the default size is a million characters.
_BUFFER_CHARS = 1 << 15
_NESTED_TYPES = (ArrayType, MapType, StructType)
_INFERRED_TYPES = ("bigint", "double", "timestamp")


def write_csv(frame: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with CSV files that include a header, serializing nested columns as JSON.

    An empty DataFrame still produces a header. With ``partition_by``, only the partitions present in ``frame``
    are overwritten.
    """
    serialized_df = frame.selectExpr(
        *(
            (
                f"to_json(`{field.name}`) AS `{field.name}`"
                if isinstance(field.dataType, _NESTED_TYPES)
                else f"`{field.name}`"
            )
            for field in frame.schema
        )
    )
    writer = files.create_overwrite_writer(
        serialized_df, path, bool(partition_by)
    ).options(**_DIALECT, timestampFormat=_TIMESTAMP_FORMAT)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(
        path, mode="overwrite", lineSep="\n"
    )


def write_csv_folders(frame: DataFrame, path: str, partition_by: str) -> None:
    """Like :func:`write_csv`, for a high-cardinality ``partition_by``. Requires flat columns with simple names."""
    if not local_folders.is_new_and_local(frame.sparkSession, path):
        write_csv(frame, path, partition_by)
        return
    data_columns = frame.drop(partition_by).columns
    options = {name: str(value) for name, value in _DIALECT.items()}
    line = to_csv(
        struct(*data_columns),
        options | {"timestampFormat": _TIMESTAMP_FORMAT, "lineSep": "\n"},
    )
    lines_df = frame.select(partition_by, line).toDF("key", "line")
    header = ",".join(data_columns) + "\n"
    get_partition_folder = partial(local_folders.partition_folder, partition_by)
    local_folders.write_folders(
        lines_df, path, get_partition_folder, "csv", header.encode()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    na_columns: Sequence[str] | None = None,
    **options: object,
) -> DataFrame:
    """Read the output of :func:`write_csv`, using one task per file.

    Empty fields are read as null, as are :data:`NA_VALUES` in ``na_columns`` (all string columns by default).
    Additional ``options`` are passed to Spark's reader.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nested_types = {
        field.name: field.dataType
        for field in target_schema
        if isinstance(field.dataType, _NESTED_TYPES)
    }
    csv_schema = StructType()
    for field in target_schema:
        csv_schema.add(
            field.name, StringType() if field.name in nested_types else field.dataType
        )
    reader = spark.read.options(
        **_DIALECT, multiLine=True, lineSep="\n", mode="FAILFAST", enforceSchema=False
    )
    df = nullify_missing_values(
        reader.options(inputBufferSize=_BUFFER_CHARS, **options).csv(path, csv_schema),
        na_columns,
    )
    return df.withColumns(
        {name: from_json(f"`{name}`", dtype) for name, dtype in nested_types.items()}
    )


def read_by_header(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings by header name, regardless of file size, line endings or column layout.

    Each row includes its source ``file`` and zero-based ``position`` in that file. Raises ``ValueError`` if a header
    is missing a requested column. A record whose field count differs from its header's fails the job.
    """
    df = _select_fields_by_name(CsvRecords(spark, paths), columns)
    return df.select(
        *(df["values"][index].alias(name) for index, name in enumerate(columns)),
        "file",
        "position",
    )


def read_untyped_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read external CSV with a header, inferring a numeric or timestamp type where all non-null values parse as one."""
    records = CsvRecords(spark, [path])
    columns = records.headers().agg(min_by("fields", "file")).first()[0] or []
    raw_df = _select_fields_by_name(records, columns).selectExpr(
        *(f"values[{index}]" for index in range(len(columns)))
    )
    return _cast_to_inferred_types(nullify_missing_values(raw_df.toDF(*columns), None))


def read_keyless_matrix(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Return the materialized ``position`` and ``embedding`` rows of a single headerless file, and the row count.

    Raises ``ValueError`` if the rows differ in width or contain anything other than finite numbers.
    """
    embedding_expr = "try_cast(split(record, ',') AS array<float>) AS embedding"
    is_finite = "forall(embedding, x -> abs(x) < float('inf'))"
    matrix_df, [row_count, max_rows_per_file, min_width, max_width, valid_count] = (
        materialize_with_metrics(
            CsvRecords(spark, [path]).records().selectExpr("position", embedding_expr),
            *(
                "count(*)",
                "max(position + 1)",
                "min(size(embedding))",
                "max(size(embedding))",
                f"count_if({is_finite})",
            ),
            store=as_files,
        )
    )
    if row_count != max_rows_per_file:
        raise ValueError(
            f"{path} must be a single file, or its lines would have no order."
        )
    if min_width != max_width:
        raise ValueError(
            f"The lines of {path} differ in width: they hold from {min_width} to {max_width} values."
        )
    if valid_count < row_count:
        raise ValueError(
            f"{row_count - valid_count} lines of {path} hold values that are not finite numbers."
        )
    return matrix_df, row_count


def write_matrices(vectors: DataFrame, path: str) -> None:
    """Write one headerless CSV matrix per ``field``, with a ``news_id`` followed by its ``embedding`` on each line.

    The ID is included because distributed output has no row order that could map lines back to articles.
    """
    lines_df = vectors.selectExpr(
        "field",
        "concat_ws(',', string(news_id), CAST(embedding AS array<string>)) AS line",
    )
    files.create_overwrite_writer(lines_df, path).partitionBy("field").text(path)


def read_matrices(spark: SparkSession, path: str, embedding_dim: int) -> DataFrame:
    """Read the output of :func:`write_matrices`. Fails unless each ID is followed by exactly ``embedding_dim`` numbers."""
    value_columns = [f"value_{dimension}" for dimension in range(embedding_dim)]
    schema = ", ".join(
        ["news_id bigint", *(f"{name} float" for name in value_columns), "field string"]
    )
    # Disable column pruning: the reader only validates the field count when it parses every column.
    df = spark.read.option("columnPruning", False).csv(path, schema, mode="FAILFAST")
    return df.selectExpr(
        "news_id", "field", f"array({', '.join(value_columns)}) AS embedding"
    )


def nullify_missing_values(
    frame: DataFrame, columns: Sequence[str] | None
) -> DataFrame:
    """Replace empty strings and :data:`NA_VALUES` with null in ``columns``, or in all string columns if ``None``."""
    if columns is None:
        columns = [name for name, dtype in frame.dtypes if dtype == "string"]
    na_literals = ", ".join(f"'{value}'" for value in ("", *NA_VALUES))
    return frame.withColumns(
        {
            name: expr(f"if(`{name}` IN ({na_literals}), NULL, `{name}`)")
            for name in columns
        }
    )


def _select_fields_by_name(records: CsvRecords, columns: Sequence[str]) -> DataFrame:
    """Return each record's ``file``, ``position`` and an array of its ``values`` for the given columns."""
    column_positions = array(
        *(array_position("fields", name).cast("int") for name in columns)
    ).cast("array<int>")
    layouts_df = records.headers().select(
        "file", size("fields").alias("width"), column_positions.alias("places")
    )
    layouts_df, [invalid_header_count] = materialize_with_metrics(
        layouts_df, "count_if(array_contains(places, 0))"
    )
    if invalid_header_count:
        file, _, positions = (
            layouts_df.where("array_contains(places, 0)").orderBy("file").first()
        )
        raise ValueError(f"{file} lacks the column {columns[positions.index(0)]!r}.")
    error_expr = "raise_error('Record ' || position || ' of ' || file || ' does not have ' || width || ' fields.')"
    values_expr = f"if(size(fields) = width, transform(places, place -> fields[place - 1]), {error_expr}) AS values"
    parsed_df = (
        records.records(layouts_df)
        .where("position > 0")
        .withColumn("fields", fields_of("record"))
    )
    return parsed_df.selectExpr("file", values_expr, "position - 1 AS position")


def _cast_to_inferred_types(df: DataFrame) -> DataFrame:
    # Spark's schema inference would treat a numeric column containing a single "NA" as a string column.
    def try_cast_column(name: str, dtype: str):
        column = col(f"`{name}`")
        return parse_time(column) if dtype == "timestamp" else column.try_cast(dtype)

    def infer_type(name: str):
        non_null_count = count(f"`{name}`")
        return coalesce(
            *(
                when(count(try_cast_column(name, dtype)) == non_null_count, dtype)
                for dtype in _INFERRED_TYPES
            )
        )

    dtypes = df.select([infer_type(name) for name in df.columns]).first()
    return df.withColumns(
        {
            name: try_cast_column(name, dtype)
            for name, dtype in zip(df.columns, dtypes)
            if dtype
        }
    )
