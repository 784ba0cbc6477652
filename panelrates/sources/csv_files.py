"""Read folders of CSV files into DataFrames of numbered lines, and write them back.

Lines end with LF or CRLF. Any other carriage return is treated as data.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from panelrates.operators.joins import Lookup
from panelrates.runtime import pin_partitions

LINES_PER_FILE = 250_000

# Each part file's header ends with this marker followed by "<line_no>:<name>": the original line number of the
# part's first data line and the URL-encoded name of its delivery.
_ORIGIN_MARKER = " #restored-from-line:"
_ORIGIN_PATTERN = rf"{_ORIGIN_MARKER}(-?\d{{1,18}}:[\w.*+%-]*)\z"


def read_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read lines under ``folder`` in batch or streaming mode, with their file path and split offset."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(F.col("value").endswith("\r"), F.left("value", F.length("value") - 1))
        .otherwise(F.col("value"))
        .alias("line_text"),
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Assign ``line_id``, ``file_name`` and ``line_no`` to ``read_text`` output, even for files split across tasks.

    Lines are counted per input split, without being persisted or shuffled. Lines written by ``write_csv_files``
    recover the file name and line number from their original delivery.

    ``line_id`` is a 64-bit hash of the file's base name, the line number and the line text. It is stable when
    the folder is moved or files are added, so any sampling based on it is reproducible.
    """
    indexed_df = pin_partitions(
        text_df.withColumn("serial", F.monotonically_increasing_id())
    )
    joined_df = Lookup.computed(
        _compute_split_offsets(indexed_df), ["path", "split_start"]
    ).attach_to(indexed_df)
    file_line_no = F.col("serial") + F.col("shift")
    origin_offset = F.coalesce(
        F.substring_index("origin", ":", 1).cast("long") - 2, F.lit(0)
    )
    text = F.when(file_line_no > 1, F.col("line_text")).otherwise(
        F.regexp_replace("line_text", _ORIGIN_PATTERN, "")
    )
    numbered_df = joined_df.filter((file_line_no > 1) | (origin_offset == 0)).select(
        F.coalesce(
            F.try_url_decode(F.substring_index("origin", ":", -1)), "path"
        ).alias("file_name"),
        (file_line_no + origin_offset).alias("line_no"),
        text.alias("line_text"),
    )
    line_id = F.xxhash64(
        F.substring_index("file_name", "/", -1), "line_no", "line_text"
    )
    return numbered_df.select(line_id.alias("line_id"), "*")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all lines under ``folder`` as ``line_id``, ``file_name``, ``line_no`` and ``line_text``."""
    return number_lines(read_text(spark.read, folder))


def write_csv_files(
    lines_df: DataFrame,
    folder: str,
    header: str,
    batches: int = 1,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write numbered lines as CSV files under ``folder/batch=<n>``, distributed across ``batches`` partitions.

    Large deliveries are split into part files of ``lines_per_file`` lines plus a header, to be written in parallel.
    Parts that do not contain the delivery's original header use ``header``. Each header ends with an origin marker
    identifying the source file and starting line number.
    """
    part_keys = ["file_name", "part"]
    is_header = F.col("line_no") == 1
    part_index = F.when(is_header, 0).otherwise(
        F.floor((F.col("line_no") - 2) / lines_per_file)
    )
    parts_df = lines_df.select(
        "file_name", part_index.alias("part"), "line_no", "line_text"
    )
    header_text = F.coalesce(
        F.min(F.when(is_header, F.col("line_text"))), F.lit(header)
    )
    origin = F.concat_ws(
        ":", F.col("part") * lines_per_file + 2, F.url_encode("file_name")
    )
    headers_df = parts_df.groupBy(*part_keys).agg(
        F.concat(header_text, F.lit(_ORIGIN_MARKER), origin).alias("line_text")
    )
    partition_columns = {
        "batch": F.pmod(F.hash("file_name") + F.col("part"), F.lit(batches)),
        "delivery": F.sha2("file_name", 256),
        "part": F.col("part"),
    }
    (
        parts_df.filter(~is_header)
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(*part_keys)
        .withColumns(partition_columns)
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("line_no"))
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(folder, lineSep="\r\n")
    )


def _compute_split_offsets(indexed_df: DataFrame) -> DataFrame:
    """Return each split's offset (``shift``) from ``serial`` to file line number, and any ``origin`` in the header."""
    segments = indexed_df.groupBy(
        "path", "split_start", _extract_origin().alias("origin")
    )
    segments = segments.agg(F.count("*").alias("size"), F.min("serial").alias("first"))
    splits_df = segments.groupBy("path", "split_start").agg(
        F.sum("size").alias("size"),
        F.min("first").alias("first"),
        F.min_by("origin", "first").alias("origin"),
    )
    window = Window.partitionBy("path").orderBy("split_start")
    offset = F.sum("size").over(window) - F.col("size") - F.col("first") + 1
    return splits_df.select(
        "path",
        "split_start",
        offset.alias("shift"),
        F.first("origin").over(window).alias("origin"),
    )


def _extract_origin() -> Column:
    has_marker = F.col("line_text").contains(_ORIGIN_MARKER) & F.col("line_text").rlike(
        _ORIGIN_PATTERN
    )
    return F.when(
        (F.col("split_start") == 0) & has_marker,
        F.regexp_extract("line_text", _ORIGIN_PATTERN, 1),
    )
