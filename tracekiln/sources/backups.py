"""Read archives of SQL dumps as DataFrames without restoring a database.

Each `backup_dir` holds successive dumps of one database server and forms an independent snapshot
series. The snapshot time is the file's modification time, never the date in its name.

Large dumps are split into byte ranges and read in parallel; gzip files are first decompressed to a
plain copy (see `archives`). A large dump stored in a table row is written to a scratch file first.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tracekiln.functions.columns import built_once, zero_if_null, all_not_null
from tracekiln.functions.literals import SINGLE_QUOTED, sql_value
from tracekiln.functions.payload import FLAG, LONG, TIME, FieldType
from tracekiln.functions.times import naive_timestamp
from tracekiln.operators.dedupe import last_where
from tracekiln.operators.joins import broadcast_if_small, union_all
from tracekiln.operators.ordered import OrderedGroups, running_sum
from tracekiln.options import BACKUP_PATTERN
from tracekiln.sources import bzip2_blocks, dump_reader
from tracekiln.sources.archives import decompress_gzip_files, max_unsplit_bytes
from tracekiln.sources.ranges import split_into_ranges, range_bytes
from tracekiln.sources.tables import read_table
from tracekiln.storage.files import Location
from tracekiln.storage.task_files import PLAIN_COPY_TYPE
from tracekiln.storage.workspace import (
    materialize,
    materialize_with_metric,
    create_scratch_dir,
)

cloudpickle.register_pickle_by_value(bzip2_blocks)
cloudpickle.register_pickle_by_value(dump_reader)

DUMP_KEY = ["backup_dir", "file_name"]
_RECORD_SCHEMA = from_arrow_schema(dump_reader.RECORD_SCHEMA, prefer_timestamp_ntz=True)
_LISTING_SCHEMA = from_arrow_schema(
    dump_reader.LISTING_SCHEMA, prefer_timestamp_ntz=True
)
_COMPRESSED_BYTES_PER_TASK = 32 << 20
# Approximate bzip2 compression ratio. Byte ranges of bzip2 files are smaller by this factor.
_BZIP2_RATIO = 8
# Some ranges are read twice, so splitting only pays off for files with more ranges than this.
_MAX_UNSPLIT_RANGES = 3
_MAX_CONTENT_BYTES = 2 << 30
# Inline content is only written to a scratch file if its file name matches this pattern.
_SAFE_NAME_PATTERN = r"\A\w[\w .-]{0,200}\z"
_MAX_BROADCAST_NAMES = 500_000
# Target bytes of split rows per task, and the overhead of each value on top of its text.
_SPLIT_BYTES_PER_TASK = 64 << 20
_BYTES_PER_VALUE = 48
_LITERAL_PATTERN = rf"(?s)(?:_binary )?{SINGLE_QUOTED}|[^,]++"


def read_files_from_table(
    spark: SparkSession, folder: str, table: str = "dump_files"
) -> DataFrame:
    """Read dump files, including their content, from a table in a data folder."""
    return read_table(spark, folder, table)


def read_files_with_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Union `dump_files` and `dump_archive`, preferring `dump_files` for files present in both."""
    recent = read_files_from_table(spark, folder)
    archived = read_files_from_table(spark, folder, "dump_archive")
    return recent.unionByName(
        filter_by_name_list(archived, recent.select(*DUMP_KEY), listed=False)
    )


def list_files_in_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the files in `folders` non-recursively, with modification times in UTC.

    Tasks list and later stream the files through Arrow file systems (local, HDFS, S3, GCS, Azure).
    Unlike Spark's binary file source, these support empty files and files over 2 GB. The listing
    is repartitioned evenly, regardless of folder.
    """
    folder_uris = [
        (path, Location(spark, path).arrow_uri())
        for path in dict.fromkeys(map(str, folders))
    ]
    folders_df = spark.createDataFrame(
        folder_uris, "backup_dir string, folder_uri string"
    )
    files = materialize(
        folders_df.mapInArrow(dump_reader.list_folders, _LISTING_SCHEMA)
    )
    (compressed_bytes,) = files.agg(zero_if_null(F.sum("size_bytes"))).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        compressed_bytes // _COMPRESSED_BYTES_PER_TASK,
    )
    return files.repartition(num_partitions, *DUMP_KEY)


def filter_by_name_pattern(
    files: DataFrame, pattern: str = BACKUP_PATTERN
) -> DataFrame:
    """Keep files whose name starts with a match of `pattern`."""
    return files.where(F.col("file_name").rlike(rf"\A(?:{pattern})"))


def filter_by_name_list(
    files: DataFrame, names: DataFrame, listed: bool = True
) -> DataFrame:
    """Keep files that are in `names`, or those that are not if `listed` is False.

    Unless `names` is very large, it is broadcast to avoid shuffling the files.
    """
    lookup = broadcast_if_small(names, names.count(), _MAX_BROADCAST_NAMES)
    return files.join(lookup, names.columns, "left_semi" if listed else "left_anti")


def unpack(files: DataFrame, tables: dump_reader.Tables) -> Backups:
    """Parse each file once, keeping the (database, table) pairs in `tables`, or all if None."""
    tables = None if tables is None else frozenset(tables)
    unpack_fn = _unpack_contents if "content" in files.columns else _unpack_files
    return Backups(unpack_fn(files, tables))


@dataclass(frozen=True)
class Backups:
    """Records parsed from SQL dumps.

    Completeness is only known at the end of a dump, so `records` can include records from
    unreadable dumps. `numbered` filters those out.
    """

    records: DataFrame

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per file; `snapshot_seq` ranks each folder's readable dumps by time, then name."""
        files = self.records.where(all_not_null("readable")).select(
            *DUMP_KEY,
            "size_bytes",
            "packing",
            "readable",
            F.col("modified_at").alias("snapshot_time"),
        )
        numbered = group_by_backup_dir(files).running(
            snapshot_seq=running_sum(F.col("readable").cast("int"))
        )
        snapshot_seq = F.when(F.col("readable"), F.col("snapshot_seq").cast("int"))
        return materialize(numbered.with_columns(snapshot_seq=snapshot_seq).rows())

    def numbered(self, df: DataFrame) -> DataFrame:
        """Keep rows from readable dumps and add `snapshot_seq` and `snapshot_time`."""
        snapshots = self.catalog.where("readable").select(
            *DUMP_KEY, "snapshot_seq", "snapshot_time"
        )
        return df.join(snapshots, DUMP_KEY)

    def definitions(self) -> DataFrame:
        """Return one row per dump and table with its `columns`, including empty tables."""
        tables = self.records.where(F.col("first_row") == 0)
        return tables.select(*DUMP_KEY, "database_name", "table_name", "columns")

    def literals(self) -> DataFrame:
        """Return every table row with its 1-based `row_position` and its SQL `literals`."""
        return _split_rows(self.records, "database_name", "table_name", "columns")

    def numbered_literals(self) -> DataFrame:
        """Return the `literals` of readable dumps with snapshot columns, in bounded partitions.

        Stored dumps compress so well that their size is a poor estimate of the size of their rows.
        The INSERT lines are therefore measured, joined to their snapshots and repartitioned before
        they are split.
        """
        statements = self.records.where(all_not_null("tuples"))
        value_count = F.size("tuples").cast("long") * F.size("columns")
        estimated_bytes = (
            F.octet_length(F.array_join("tuples", "")) + value_count * _BYTES_PER_VALUE
        )
        (total_bytes,) = statements.agg(zero_if_null(F.sum(estimated_bytes))).first()
        parallelism = statements.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, total_bytes // _SPLIT_BYTES_PER_TASK + 1)
        table_key = ("database_name", "table_name")
        repartitioned = self.numbered(statements).repartition(
            num_partitions, *DUMP_KEY, *table_key, "first_row"
        )
        return _split_rows(
            repartitioned, "snapshot_seq", "snapshot_time", *table_key, "columns"
        )

    def table(
        self,
        databases: Collection[str],
        name: str,
        fields: Mapping[str, FieldType],
        **extra_cols: Column,
    ) -> DataFrame:
        """Return one table's typed `fields` from all dumps, with `database_name` and `row_position`.

        Fields are resolved against each dump's own table definition; missing fields are null.
        `extra_cols` adds expressions over that definition's `columns`.
        """
        field_indexes = {
            f"_at_{field}": F.array_position("columns", field).cast("int") - 1
            for field in fields
        }
        statements = self.records.where(
            F.col("database_name").isin(*databases) & (F.col("table_name") == name)
        ).withColumns(field_indexes | extra_cols)
        typed_cols = (
            _parse_field(field, kind).alias(field) for field, kind in fields.items()
        )
        # The `inline` generator stops downstream filters from splitting each row's text again.
        return _split_rows(
            statements, "database_name", *field_indexes, *extra_cols
        ).select(
            *DUMP_KEY,
            "database_name",
            "row_position",
            *extra_cols,
            F.inline(F.array(F.struct(*typed_cols))),
        )


def group_by_backup_dir(dumps: DataFrame) -> OrderedGroups:
    """Group catalog rows by `backup_dir`, ordered by snapshot time and file name."""
    return OrderedGroups.of(dumps, ["backup_dir"], "snapshot_time", "file_name")


def _unpack_contents(files: DataFrame, tables: dump_reader.Tables) -> DataFrame:
    """Parse inline content into materialized records, shuffling only the parsed records."""
    spark = files.sparkSession
    is_large = _is_large(F.length("content"), _range_size(spark, _MAX_CONTENT_BYTES))
    flagged_files = files.withColumn(
        "is_large", is_large & F.col("file_name").rlike(_SAFE_NAME_PATTERN)
    )
    scratch_uri = Location(spark, create_scratch_dir(spark, "dumps")).arrow_uri()
    records = flagged_files.mapInArrow(
        partial(dump_reader.read_or_copy, tables=tables, scratch_uri=scratch_uri),
        from_arrow_schema(dump_reader.RECORD_OR_COPY_SCHEMA, prefer_timestamp_ntz=True),
    )
    is_copy = all_not_null("folder_uri")
    rebalanced = records.hint("rebalance", *DUMP_KEY)
    records, copy_count = materialize_with_metric(
        rebalanced, F.count_if(is_copy), "table_name"
    )
    if not copy_count:
        return records.drop("folder_uri")
    listing = materialize(records.where(is_copy).select(*_LISTING_SCHEMA.names))
    return (
        records.where(~is_copy)
        .drop("folder_uri")
        .unionByName(_unpack_files(listing, tables))
    )


def _unpack_files(files: DataFrame, tables: dump_reader.Tables) -> DataFrame:
    """Parse listed files into materialized records, splitting large files into byte ranges."""
    spark = files.sparkSession
    files = _with_plain_copies(files)
    length = F.coalesce("copy.length", "size_bytes")
    is_splittable = ~_has_compression("gz") | all_not_null("copy")
    (total_bytes,) = (
        files.where(is_splittable)
        .agg(zero_if_null(F.sum(length * _compression_ratio())))
        .first()
    )
    range_size = _range_size(spark, total_bytes)
    is_large = is_splittable & _is_large(length, range_size)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _COMPRESSED_BYTES_PER_TASK
    )

    ranges = split_into_ranges(files.where(is_large), length, range_size).repartition(
        num_partitions
    )
    schema = StructType(
        [*ranges.schema, *from_arrow_schema(dump_reader.OUTLINE_SCHEMA)]
    )
    ranges = materialize(
        ranges.mapInArrow(partial(dump_reader.outline_ranges, tables=tables), schema)
    )
    is_complete = last_where(all_not_null("complete"), "complete", "start").eqNullSafe(
        True
    )
    file_statuses = ranges.groupBy(*files.columns).agg(
        (is_complete & ~F.bool_or("damaged")).alias("readable"),
        F.bool_or("unsound").alias("unsound"),
    )
    # Once in many terabytes, compressed data matches a block marker by chance. Only a sequential
    # read of the file can distinguish such a false positive from corruption.
    fallback_files = file_statuses.where("unsound")
    split_files = file_statuses.where(~F.col("unsound"))
    unsplit_files = files.where(~is_large).unionByName(
        fallback_files.select(*files.columns)
    )
    compression = (
        F.when(_has_compression("bz2"), "bz2")
        .when(_has_compression("gz"), "gz")
        .otherwise("plain")
    )
    record_dfs = [
        unsplit_files.mapInArrow(
            partial(dump_reader.read_dumps, tables=tables), _RECORD_SCHEMA
        ),
        _read_ranges(
            ranges.join(split_files.where("readable"), DUMP_KEY, "left_semi"),
            tables,
            num_partitions,
        ),
        split_files.select(
            *DUMP_KEY,
            "modified_at",
            "size_bytes",
            compression.alias("packing"),
            "readable",
        ),
    ]
    return materialize(
        union_all(record_dfs, fill_missing=True).hint("rebalance", *DUMP_KEY),
        "table_name",
    )


def _with_plain_copies(files: DataFrame) -> DataFrame:
    """Add `path`, and a decompressed `copy` for gzip files large enough to cause stragglers."""
    spark = files.sparkSession
    length = F.col("size_bytes")
    is_gzip = _has_compression("gz")
    files = files.withColumn(
        "path", F.concat_ws("/", F.url_decode("folder_uri"), "file_name")
    )
    size_stats = files.agg(
        zero_if_null(F.sum(length)), zero_if_null(F.max(F.when(is_gzip, length)))
    )
    total_bytes, max_gzip_bytes = size_stats.first()
    range_size = range_bytes(spark, total_bytes)
    if max_gzip_bytes <= (
        threshold := max_unsplit_bytes(spark, total_bytes, range_size)
    ):
        return files.withColumn("copy", F.lit(None).cast(PLAIN_COPY_TYPE))
    copies = decompress_gzip_files(
        files.where(is_gzip & (length > threshold)), range_size
    )
    # Safe to broadcast: each file exceeds one core's share, so there are fewer copies than cores.
    return files.join(F.broadcast(copies), "path", "left")


def _has_compression(extension: str) -> Column:
    return F.col("file_name").endswith(f".{extension}")


def _compression_ratio() -> Column:
    return F.when(_has_compression("bz2"), _BZIP2_RATIO).otherwise(1)


def _range_size(spark: SparkSession, total_bytes: int) -> Column:
    return F.ceil(range_bytes(spark, total_bytes) / _compression_ratio())


def _is_large(length: Column, range_size: Column) -> Column:
    return length > _MAX_UNSPLIT_RANGES * range_size


def _read_ranges(
    outlined_ranges: DataFrame, tables: dump_reader.Tables, num_partitions: int
) -> DataFrame:
    """Parse byte ranges into records, numbering each table's rows consecutively across ranges."""
    preceding_window = Window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    outlines = F.collect_list(F.when(F.size("outline") > 0, F.col("outline")))
    ranges = outlined_ranges.withColumn(
        "before", F.flatten(outlines.over(preceding_window.partitionBy(*DUMP_KEY)))
    )
    schema = from_arrow_schema(
        dump_reader.RANGE_RECORD_SCHEMA, prefer_timestamp_ntz=True
    )
    read_fn = partial(dump_reader.read_ranges, tables=tables)
    records = materialize(
        ranges.repartition(num_partitions).mapInArrow(read_fn, schema)
    )

    records = records.withColumn(
        "table", F.struct(*DUMP_KEY, "database_name", "table_name")
    )
    row_counts = records.groupBy("table", "start").agg(
        F.sum(F.array_size("tuples")).alias("rows")
    )
    offsets = row_counts.withColumn(
        "offset",
        zero_if_null(F.sum("rows").over(preceding_window.partitionBy("table"))),
    )
    first_row = F.col("first_row") + F.when(
        all_not_null("tuples"), F.col("offset")
    ).otherwise(0)
    with_offsets = records.join(materialize(offsets), ["table", "start"])
    return with_offsets.withColumn("first_row", first_row).select(*_RECORD_SCHEMA.names)


def _split_rows(statements: DataFrame, *passthrough_cols: str) -> DataFrame:
    rows = statements.withColumn("width", F.size("columns")).select(
        *DUMP_KEY,
        *passthrough_cols,
        "first_row",
        "width",
        F.posexplode("tuples").alias("offset", "text"),
    )
    # Fast path: one token per column means no value contains a comma, so skip the slower regex.
    tokens = F.split("text", ",")
    literals = F.when(F.size(tokens) == F.col("width"), tokens).otherwise(
        F.regexp_extract_all("text", F.lit(_LITERAL_PATTERN), 0)
    )
    position = F.col("first_row") + F.col("offset")
    return rows.select(
        *DUMP_KEY,
        *passthrough_cols,
        position.alias("row_position"),
        literals.alias("literals"),
    )


@built_once
def _parse_field(field: str, kind: FieldType) -> Column:
    literal = F.get("literals", F.col(f"_at_{field}"))
    unquoted = F.btrim(literal, F.lit("'"))
    if kind is LONG:
        return F.when(
            literal.rlike(r"\A(-?[0-9]+|'[0-9]+')\z"), unquoted.try_cast("long")
        )
    if kind is TIME:
        return F.when(literal.startswith("'"), naive_timestamp(unquoted))
    if kind is FLAG:
        return literal.eqNullSafe("1")
    return sql_value(literal)
