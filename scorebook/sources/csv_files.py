"""Read and write interoperable CSV files: a header row, quotes escaped by doubling, and no whitespace trimming."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    replace,
    struct,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from scorebook.functions.csv_text import (
    find_field_indexes,
    fields,
    parse_header,
    split_records,
)
from scorebook.functions.parsing import quoted
from scorebook.operators.conform import MissingColumnsError
from scorebook.operators.lookup import Lookup
from scorebook.schemas import FEEDS, INT, STRING, build_schema
from scorebook.sources.literals import literal_table
from scorebook.sources.markers import Folder, MarkerLog
from scorebook.sources.scratch import Staging, shared_root

# Lineage column: a struct of the record's source file and an offset that increases within that file.
SOURCE = "source"

# Multiline CSV files are not splittable, so cap the records per file to keep reads parallel.
RECORDS_PER_FILE = 200_000

# Non-data files left by writers: checksums, staged files, incomplete attempts and commit markers.
_NON_DATA_PATH_PATTERN = re.compile(
    r"(^|/)(\.|_(temporary|ready|spark_metadata|pending-\w+)/|_(SUCCESS|(started|committed)_\d+)$)"
)
_EXPORT_FILE = "part-{:06d}.csv"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new folder of CSV files with an upper-case header."""
    header = [name if name in partition_by else name.upper() for name in df.columns]
    writer = df.toDF(*header).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(folder, lineSep="\n")


def read_csv(
    spark: SparkSession,
    folders: str | Sequence[str],
    required: Sequence[str],
    optional: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all files under ``folders`` as string columns plus ``SOURCE``, resolving columns by each file's header.

    Tolerates differences in header case, column order, extra columns and line endings. ``renames`` maps source
    header names to target column names. Raises :class:`MissingColumnsError` eagerly if a file lacks a required
    column. Large files are split across tasks unless they contain multiline values.
    """
    target_to_source = {
        target.lower(): source.lower() for source, target in (renames or {}).items()
    }
    columns = [*required, *optional]
    source_cols = [target_to_source.get(name, name) for name in columns]

    inputs = _InputFiles(
        spark, folders if isinstance(folders, (list, tuple)) else [folders]
    )
    files = _describe_files(spark, inputs.readable, source_cols)
    if not files:
        raise MissingColumnsError(f"{folders}, which holds no CSV header,", required)
    for file in files:
        if missing := [
            name
            for name, index in zip(source_cols, file.at[: len(required)], strict=False)
            if index < 0
        ]:
            raise MissingColumnsError(
                inputs.originals.get(file.file, file.file), missing
            )

    parsers = {False: _split_by_line, True: _parse_multiline_files}
    scans = [
        parse(spark, matching_files)
        for is_multiline, parse in parsers.items()
        if (
            matching_files := [
                file for file in files if file.has_breaks == is_multiline
            ]
        )
    ]
    df = reduce(DataFrame.unionByName, scans)
    if all(file.at == files[0].at for file in files):
        field_indexes = files[0].at
    else:
        layouts = literal_table(
            spark, build_schema(file=STRING, at=ArrayType(INT)), map(Row.asDict, files)
        )
        df = Lookup.of(layouts, ["file"]).attach(df, spread_by=["offset"])
        field_indexes = [f"at[{index}]" for index in range(len(columns))]
    return inputs.under_own_names(df).selectExpr(
        *[
            f"get(fields, {index}) AS {quoted(name)}"
            for index, name in zip(field_indexes, columns, strict=True)
        ],
        f"struct(file, offset) AS {SOURCE}",
    )


class _InputFiles:
    """Data files under the given folders. Spark skips names starting with '_', so those are copied to staging."""

    def __init__(self, spark: SparkSession, folders: Sequence[str]) -> None:
        self.readable: list[str] = []
        self.empty: list[str] = []
        self.originals: dict[str, str] = {}
        for folder in (Folder(spark, path) for path in folders):
            base_uri = folder.uri
            for relative_path, size in folder.walk():
                if _NON_DATA_PATH_PATTERN.search(relative_path):
                    continue
                path, filename = (
                    f"{base_uri}/{relative_path}",
                    relative_path.rpartition("/")[2],
                )
                if size and filename.startswith("_"):
                    staging_dir = Staging().new_folder(
                        spark, f"{shared_root(spark)}/scorebook/input"
                    )
                    folder.copy_file(relative_path, staging_dir, f"copy{filename}")
                    self.originals[
                        staged_path := f"{staging_dir.uri}/copy{filename}"
                    ] = path
                    path = staged_path
                (self.readable if size else self.empty).append(path)

    def under_own_names(self, df: DataFrame) -> DataFrame:
        """Replace staged paths in the ``file`` column with the original paths."""
        return df.replace(self.originals, subset="file") if self.originals else df


def _escape_globs(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _decode_file_path(encoded_path: str = "_metadata.file_path") -> Column:
    return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("file")


def _describe_files(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> list[Row]:
    """Describe each ``file`` with a header: ``width``, column indexes (``at``) and multiline flag (``has_breaks``)."""
    if not paths:
        return []
    lines = spark.read.text(_escape_globs(paths)).filter("value != ''")
    line_order = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    quote_count = when(col("value").contains('"'), regexp_count("value", lit('"')))
    # collect_set makes Spark use hash aggregation; aggregating only the header string would require a sort.
    files = (
        lines.select("value", "_metadata.file_path", line_order)
        .groupBy("file_path")
        .agg(
            parse_header(min_by("value", "place")).alias("header"),
            array_contains(collect_set(quote_count % 2), 1).alias("has_breaks"),
        )
    )
    layout_cols = F.size("header").alias("width"), find_field_indexes(
        col("header"), columns
    ).alias("at")
    return sorted(
        file
        for file in files.select(
            _decode_file_path("file_path"), "has_breaks", *layout_cols
        ).collect()
        if file.width
    )


def _split_by_line(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    schema = build_schema(
        **{
            f"field_{index}": STRING
            for index in range(max(file.width for file in files))
        }
    )
    records = spark.read.options(**_CSV_OPTIONS).csv(
        _escape_globs(file.file for file in files), schema=schema
    )
    return records.select(
        array("*").alias("fields"),
        _decode_file_path(),
        monotonically_increasing_id().alias("offset"),
    )


def _parse_multiline_files(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    """Parse multiline CSV from raw text, since Spark's multiline parser supports only one line ending per file."""
    contents = spark.read.text(
        _escape_globs(file.file for file in files), wholetext=True
    )
    records = contents.select(
        _decode_file_path(),
        posexplode(split_records(col("value"))).alias("offset", "record"),
    ).filter("offset > 0")
    values = transform(fields(col("record")), lambda value: when(value != "", value))
    return records.select(values.alias("fields"), "file", col("offset").cast("bigint"))


def read_whole_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Recursively read manually uploaded files under ``root``/``prefix`` into the raw_files feed schema.

    Empty files get a null ``uploaded_at`` because they have no records to order by upload time.
    """
    base_uri = Folder(spark, root).uri
    inputs = _InputFiles(spark, [f"{base_uri}/{prefix}"])
    empty_files = [
        {"object_key": path[len(base_uri) + 1 :], "csv_text": ""}
        for path in inputs.empty
    ]
    files = spark.read.load(
        _escape_globs(inputs.readable), format="binaryFile"
    ).withColumnRenamed("path", "file")
    non_empty_files = inputs.under_own_names(files).select(
        substr("file", lit(len(base_uri) + 2)).alias("object_key"),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        col("content").cast("string").alias("csv_text"),
    )
    return non_empty_files.union(literal_table(spark, FEEDS["raw_files"], empty_files))


def export_csv(df: DataFrame, folder: str) -> None:
    """Export a table as ``part-000000.csv`` and so on, directly in a folder and in place of its earlier export.

    All files are written aside first, so a failed query leaves the earlier export as it was. Where that had more
    files, the surplus ones are left with only the header. No file that an export did not write is ever touched.
    """
    spark = df.sparkSession
    target = Folder(spark, folder)
    markers = MarkerLog(spark, f"{folder}/_ready")
    previous_file_count = (markers.latest() or {}).get("files", 0)
    with Staging() as staging:
        staging_dir = staging.new_folder(
            spark, f"{target.path}/_pending"
        ).path.rpartition("/")[2]
        write_csv(df, f"{target.path}/{staging_dir}/rows")
        staged_files = target.glob(f"{staging_dir}/rows/*.csv")
        if len(staged_files) < previous_file_count:
            write_csv(df.limit(0), f"{target.path}/{staging_dir}/header")
            header = target.read_text(target.glob(f"{staging_dir}/header/*.csv")[0])
            for index in range(len(staged_files), previous_file_count):
                staged_files.append(f"{staging_dir}/{index}")
                target.create_text(staged_files[-1], header)

        filenames = [_EXPORT_FILE.format(index) for index in range(len(staged_files))]
        if conflicts := [
            name for name in filenames[previous_file_count:] if target.has(name)
        ]:
            raise FileExistsError(f"{target.path}/{conflicts[0]} is not from an export")
        manifest = {"files": len(filenames), "schema": df.schema.jsonValue()}
        markers.add(manifest | {"complete": False})
        for staged_file, name in zip(staged_files, filenames, strict=True):
            target.put_in_place(staged_file, name)
        markers.add(manifest | {"complete": True})


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the completed export in ``folder`` using its original schema."""
    marker = MarkerLog(spark, f"{folder}/_ready").latest() or {}
    if not marker.get("complete"):
        raise LookupError(f"{folder} holds no complete export")
    paths = _escape_globs(
        f"{folder}/{_EXPORT_FILE.format(index)}" for index in range(marker["files"])
    )
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(paths, schema=StructType.fromJson(marker["schema"]))
