"""Readers that parse raw CSV into a declared schema, matching columns by name.

Line 1 of a file is its header, and other empty lines are skipped. Extra columns are ignored, short
lines are padded with nulls and lines with too many fields are rejected. Missing-value tokens and
values that cannot be parsed as their type become null. Strings are never trimmed.

`read_csv_table` reads one large table in a single pass. `CsvFiles` reads many files that each have
their own column layout, and tracks line numbers.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    when,
)

from stayline.functions import csv_fields
from stayline.functions.measures import bin_index
from stayline.functions.parsing import parse_as
from stayline.functions.templates import literal
from stayline.schema import FILE_ORDER, Columns, require_columns
from stayline.sources import filesystem
from stayline.sources.scratch import materialize

_LINES_PER_CHUNK = 4096


def read_csv_table(
    spark: SparkSession, path: str, columns: Columns, *, ordered: bool = False
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, without a shuffle.

    With `ordered`, add a `filerow` sort key that orders rows by file path and position in the file.
    A missing input or column fails immediately; a mismatched header fails when its file is scanned.
    """
    lines_df, header = _read_lines_and_header(
        spark, path, *(_line_position_columns() if ordered else ())
    )
    require_columns(header, columns, path)

    fields_df = _with_fields(lines_df.where(col("line") != ""))
    is_valid_row = when(_is_header(header, columns, path), False).otherwise(
        size("fields") <= len(header)
    )
    typed_df = _with_typed_columns(
        fields_df.where(is_valid_row), columns, map(header.index, columns)
    )
    order_columns = (
        [struct("filepath", "split", "row").alias(FILE_ORDER)] if ordered else []
    )
    return typed_df.select(*columns, *order_columns)


def read_rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the lines `read_csv_table` rejects, with file paths. Only lines with excess commas are split."""
    lines_df, header = _read_lines_and_header(
        spark, path, _normalise_file_uri("_metadata.file_path")
    )
    has_excess_commas = octet_length(
        substring_index("line", ",", len(header))
    ) < octet_length("line")
    is_rejected = when(
        has_excess_commas, size(csv_fields.split_fields("line")) > len(header)
    )
    return lines_df.where(is_rejected).select(
        "filepath", col("line").alias("rejected_line")
    )


def _read_lines_and_header(
    spark: SparkSession, path: str, *extra_columns: Column
) -> tuple[DataFrame, list[str]]:
    filesystem.require_input(spark, path)
    lines_df = spark.read.text(path, lineSep="\n").select(line_text(), *extra_columns)
    # The first row is a header: Spark reads the largest split first, and no split of a file exceeds its first.
    first_row = lines_df.select(csv_fields.header_names("line")).first()
    return lines_df, first_row[0] if first_row else []


def _is_header(header: Sequence[str], columns: Columns, path: str) -> Column:
    """Build a predicate that is true if `fields` equals `header` and raises on a different header.

    A scan does not expose file boundaries, so a line counts as a header if it names at least two of
    the `columns`. As a fast path, lines whose value for the first of those starts with a digit are data.
    """
    first_field = f"get(fields, {header.index(next(iter(columns)))})"
    mismatch_error = raise_error(
        concat(lit(f"the files in {path} differ in layout: "), "line")
    )
    return (
        when(expr(f"left({first_field}, 1) BETWEEN '0' AND '9'"), False)
        .when(
            size(array_intersect("fields", _string_array_literal(columns))) < 2, False
        )
        .when(col("fields") == _string_array_literal(header), True)
        .otherwise(mismatch_error)
    )


class CsvFiles(ABC):
    """A set of CSV files, each parsed according to its own header.

    Attributes:
        files: One row per file, with its `filepath` and `header`. The header is null for an empty file.
    """

    files: DataFrame

    @abstractmethod
    def _with_lines(self, files_df: DataFrame) -> DataFrame:
        """Expand `files_df` to one row per line, adding the columns `line_no` and `line`."""

    def parse(self, files_df: DataFrame, columns: Columns) -> DataFrame:
        """Parse `files_df`, a subset of `self.files`, into one row per non-empty data line.

        Each row has `filepath`, `line_no`, the typed columns, `surplus` (its field count minus
        the header's) and `rejected_line` (the raw text, if `surplus` is positive).
        Columns missing from a file are null.
        """
        lines_df = self._with_lines(with_header_layout(files_df, columns)).where(
            "line_no > 1 AND line <> ''"
        )
        rejected_line = when(col("surplus") > 0, col("line")).alias("rejected_line")
        return parse_typed_fields(lines_df, columns).select(
            "filepath", "line_no", *columns, "surplus", rejected_line
        )


class CsvTexts(CsvFiles):
    """CSV files stored in a table, one row per file, as `filepath` and `filetext`."""

    def __init__(self, texts_df: DataFrame) -> None:
        has_text = ~col("filetext").isin("", csv_fields.BYTE_ORDER_MARK)
        first_lines_df = texts_df.withColumn(
            "header", split("filetext", csv_fields.LINE_END, 2)[0]
        )
        self.files = first_lines_df.withColumn(
            "header", when(has_text, csv_fields.header_names("header"))
        )

    def _with_lines(self, files_df: DataFrame) -> DataFrame:
        # Repartition by chunks of lines so that a large file is parsed in parallel.
        exploded_lines = posexplode(split("filetext", csv_fields.LINE_END))
        return (
            files_df.select("*", exploded_lines.alias("index", "line"))
            .withColumn("line_no", col("index").cast("bigint") + 1)
            .repartition("filepath", bin_index("line_no", _LINES_PER_CHUNK))
        )


class CsvFolder(CsvFiles):
    """Files listed recursively under a folder, each with its `relative_path`.

    Only files whose name is in `names` are read, and large ones are split across tasks.
    """

    def __init__(self, spark: SparkSession, root: str, names: Sequence[str]) -> None:
        filesystem.require_input(spark, root)
        scan_df = spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
        csv_lines_df = scan_df.where(col("_metadata.file_name").isin(*names))
        # Materialize so that both downstream consumers see the same row IDs.
        self._lines = materialize(
            csv_lines_df.select(line_text(), *_line_position_columns()), "lines"
        )

        splits_df = self._lines.groupBy("filepath", "split").agg(
            count("*").alias("lines"),
            F.min("row").alias("first_row"),
            min_by("line", "row").alias("first_line"),
        )
        file_window = Window.partitionBy("filepath").orderBy("split")
        preceding_lines = F.sum("lines").over(file_window) - col("lines")
        self._splits = materialize(
            splits_df.withColumn("row_to_line", preceding_lines - col("first_row") + 1),
            "splits",
        )

        headers_df = self._splits.where(col("split") == 0).select(
            "filepath", csv_fields.header_names("first_line").alias("header")
        )
        paths_df = list_input_files(scan_df).select(
            _normalise_file_uri("uri"),
            get_relative_path(spark, root, "uri").alias("relative_path"),
        )
        self.files = paths_df.join(headers_df, "filepath", "left")

    def _with_lines(self, files_df: DataFrame) -> DataFrame:
        splits_df = self._splits.select("filepath", "split", "row_to_line").join(
            files_df, "filepath"
        )
        lines_df = self._lines.join(
            materialize(splits_df, "layouts"), ["filepath", "split"]
        )
        return lines_df.withColumn("line_no", col("row") + col("row_to_line"))


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file of a scan, including empty ones. The listing stays in the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    java_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("uri")


def get_relative_path(spark: SparkSession, root: str, uri_column: str) -> Column:
    """Return the URL-decoded path of the file in `uri_column`, relative to `root`."""
    root_pattern = rf"^\w+:(//[^/]*)?(/[^/]+){{{filesystem.depth(spark, root)}}}/"
    return url_decode(
        replace(regexp_replace(uri_column, root_pattern, ""), lit("+"), lit("%2B"))
    )


def with_header_layout(files_df: DataFrame, columns: Columns) -> DataFrame:
    """Add the field count and column positions of each file's `header`, for `parse_typed_fields`."""
    positions = {
        f"position_{i}": expr(f"int(array_position(header, {literal(name)})) - 1")
        for i, name in enumerate(columns)
    }
    return files_df.withColumns({**positions, "width": size("header")})


def parse_typed_fields(lines_df: DataFrame, columns: Columns) -> DataFrame:
    """Add the typed columns and the `surplus` field count. Requires the columns from `with_header_layout`."""
    positions = (f"position_{i}" for i in range(len(columns)))
    fields_df = _with_fields(lines_df).withColumn(
        "surplus", size("fields") - col("width")
    )
    return _with_typed_columns(fields_df, columns, positions)


def find_missing_columns(required: Iterable[str]) -> Column:
    """Return a sorted array of the required columns missing from a file's `header`."""
    return array_except(_string_array_literal(sorted(required)), col("header"))


def rename_columns(new_names: Mapping[str, str]) -> Column:
    """Return a file's `header` with columns renamed according to `new_names`."""
    rename_map = map_from_arrays(
        _string_array_literal(new_names), _string_array_literal(new_names.values())
    )
    return transform(
        "header", lambda name: coalesce(try_element_at(rename_map, name), name)
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows from `CsvFiles.parse` that were not rejected."""
    return parsed_df.where(col("surplus") <= 0).drop("surplus", "rejected_line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines from `CsvFiles.parse` that have too many fields."""
    return parsed_df.where(col("surplus") > 0).select(
        "filepath", "line_no", "rejected_line"
    )


def line_text() -> Column:
    """Strip the trailing CR of a CRLF from a text scan's line. Any other CR is preserved as data."""
    return expr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )


def _line_position_columns() -> list[Column]:
    """Return a scanned line's file path, split offset and a row ID that increases within the split."""
    return [
        _normalise_file_uri("_metadata.file_path"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    ]


def _normalise_file_uri(uri_column: str) -> Column:
    """Normalise `file:///a` to `file:/a`, since Spark uses both forms for the same file."""
    return replace(col(uri_column), lit(":///"), lit(":/")).alias("filepath")


def _string_array_literal(values: Iterable[str]) -> Column:
    return expr(literal(values))


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return _with_columns_no_pushdown(
        lines_df, {"fields": csv_fields.split_fields("line")}
    )


def _with_typed_columns(
    lines_df: DataFrame, columns: Columns, positions: Iterable[int | str]
) -> DataFrame:
    """Add the typed columns from `fields`; each position is an index or the name of a column holding one."""
    if not columns:
        return lines_df
    raw_columns = {
        f"_{name}": expr(f"get(fields, {position})")
        for name, position in zip(columns, positions)
    }
    typed_columns = {
        name: parse_as(f"_{name}", dtype) for name, dtype in columns.items()
    }
    return _with_columns_no_pushdown(lines_df.withColumns(raw_columns), typed_columns)


def _with_columns_no_pushdown(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns through a generator to block Catalyst's predicate pushdown.

    With a plain projection, each pushed-down filter would parse the line again, and the generated
    code would grow too large for the JVM to compile. That makes a scan five times slower.
    """
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*aliased_columns))))
