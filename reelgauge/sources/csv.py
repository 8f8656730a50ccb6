"""Read and write quoted multi-line CSV. Files and uploaded object bodies share one parser.

The dialect: a header, commas between fields, LF or CRLF between records, and double quotes
around fields that contain commas, line breaks or doubled quotes. Backslashes are not escape
characters. Empty fields are read as null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    explode_outer,
    get,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    stack,
    struct,
    substr,
    when,
)

from reelgauge.sources.files import resolve_save_mode
from reelgauge.sources.scratch import materialise
from reelgauge.sources.text import BYTE_ORDER_MARK

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The repetitions never backtrack, so matching takes linear time and constant stack space for any
# field length. Runs of plain characters use atomic groups, which Java matches fastest.
_QUOTED_TEXT = r'(?>[^"]*)(?:""[^"]*)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?>[^,\r\n]*)(?:\r(?!\n|\z)[^,\r\n]*)*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"
# A field and its trailing comma. The capture group excludes quotes that enclose the whole field.
_FIELD_TEXT = (
    rf'"?((?<="){_QUOTED_TEXT}(?=",)|(?<!")(?:"{_QUOTED_TEXT}")?+(?>[^,]*))"?,'
)
# A record with no unclosed quote, so it ends at its line feed regardless of what follows.
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?>[^,\n]*)'
_CLOSED_RECORD = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\n"


def _field_value(index: int) -> Column:
    text = get("fields", index)
    return when(text != "", replace(text, lit('""'), lit('"')))


def parse_csv_bodies(
    files: DataFrame,
    columns: Sequence[str],
    keep_empty: bool = False,
    header: Column | bool = True,
) -> DataFrame:
    """Parse each CSV `body` into one row per record, preserving the other input columns.

    `malformed` flags records whose field count differs from `columns`. With `keep_empty`, a file
    without records yields one row with a null `malformed`. `header` marks bodies with a header row.

    Parsing requires no shuffle. Spark's built-in CSV reader is avoided because it supports only
    one line ending style per file, and `from_csv` drops NUL characters.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    raw_records = array_remove(regexp_extract_all("body", lit(_RECORD), 1), "")
    data_records = F.slice(raw_records, lit(header).cast("int") + 1, 2**30)
    explode = explode_outer if keep_empty else F.explode
    records = files.select(*passthrough_cols, explode(data_records).alias("record"))

    fields = regexp_extract_all(concat("record", lit(",")), lit(_FIELD_TEXT), 1)
    return records.select(*passthrough_cols, fields.alias("fields")).select(
        *passthrough_cols,
        *[_field_value(index).alias(name) for index, name in enumerate(columns)],
        (array_size("fields") != len(columns)).alias("malformed"),
    )


def _concat_in_order(order_col: str) -> Column:
    return array_join(sort_array(collect_list(struct(order_col, "text")))["text"], "")


def _find_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Count each chunk's leading characters that continue a record from an earlier chunk, `owner`.

    A chunk may start inside or outside a quoted field. Both cases are scanned, then a window pass
    over one summary row per chunk resolves the actual quote state.
    """
    text = col("text")
    quote_prefixed = concat(lit('"'), "text")
    closed_records_pattern = rf"\A(?:{_CLOSED_RECORD})*+\z"
    first_record = regexp_extract(quote_prefixed, rf"\A{_CLOSED_RECORD}", 0)
    summaries = chunks.select(
        "file",
        "piece",
        (~text.rlike(closed_records_pattern)).alias("opens"),
        (~quote_prefixed.rlike(closed_records_pattern)).alias("stays_open"),
        (length(first_record) - 1).alias("rest_of_record"),
        length(text).alias("length"),
        text.rlike(r"[^\r\n]|\r(?!\n)").alias("has_record"),
    )
    file_window = Window.partitionBy("file").orderBy("piece")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = col("opens")
    stays_open = col("stays_open")
    in_quotes = col("inside")
    # A chunk either preserves the quote state, flips it, or resets it to a fixed value.
    flipped = count_if(opens & ~stays_open).over(preceding) % 2 == 1
    last_reset = last(
        when(opens == stays_open, opens != col("flipped")), ignorenulls=True
    )
    starts_record = ~in_quotes | (col("rest_of_record") > 0)
    leading_length = when(starts_record, col("rest_of_record")).otherwise(col("length"))
    return (
        summaries.withColumn("flipped", flipped)
        .withColumn(
            "inside", last_reset.over(preceding).eqNullSafe(True) != col("flipped")
        )
        .select(
            "file",
            "piece",
            when(in_quotes, leading_length).otherwise(0).alias("leading"),
            F.max(when(starts_record, col("piece"))).over(preceding).alias("owner"),
            (count_if("has_record").over(preceding) == 0).alias("has_header"),
        )
    )


def _regroup_on_record_boundaries(lines: DataFrame, piece_lines: int) -> DataFrame:
    """Regroup lines from files split across tasks into bodies that end on record boundaries."""
    numbered = lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        concat("value", lit("\n")).alias("text"),
    )
    chunk_id = struct(
        "block", (col("line") - col("line") % piece_lines).alias("first_line")
    )
    chunks = numbered.groupBy("file", chunk_id.alias("piece")).agg(
        _concat_in_order("line").alias("text")
    )
    # Chunks depend on Spark's input splits, so materialise them to keep both reads consistent.
    chunks = materialise(chunks, "csv-pieces")
    prefix = left("text", "leading")
    remainder = substr("text", col("leading") + 1)
    stacked = stack(lit(2), "owner", prefix, "piece", remainder).alias(
        "body_id", "text"
    )
    joined = chunks.join(_find_chunk_boundaries(chunks), ["file", "piece"])
    fragments = joined.select("file", "piece", "has_header", stacked).filter(
        col("text") != ""
    )
    bodies = fragments.groupBy("file", "body_id").agg(
        _concat_in_order("piece"), bool_or("has_header")
    )
    return bodies.drop("file", "body_id").toDF("body", "has_header")


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    whole_bytes: int = 32 * 2**20,
    piece_lines: int = 10_000,
) -> DataFrame:
    """Read CSV files as string columns, padding short records with nulls and truncating long ones.

    A file of up to `whole_bytes` is parsed by the task that reads it. Larger files are split
    across tasks and regrouped into chunks of about `piece_lines` lines, which adds shuffles but
    gives the same result.
    """
    is_small = col("_metadata.file_size") <= whole_bytes
    text = col("value")
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    small_files = spark.read.text(path, wholetext=True).filter(is_small)
    bodies = small_files.select(
        without_bom.alias("body"), lit(True).alias("has_header")
    )
    lines = spark.read.text(path, lineSep="\n").filter(~is_small)
    if not lines.isEmpty():
        bodies = bodies.union(_regroup_on_record_boundaries(lines, piece_lines))
    return parse_csv_bodies(bodies, columns, header=col("has_header")).select(*columns)


def write_csv(rows: DataFrame, path: str, records_per_file: int = 50_000) -> None:
    """Overwrite the folder at `path` with CSV files that round-trip exactly through `read_csv`.

    Files are kept small, because reading is cheapest when one task can parse a whole file.
    """
    writer = rows.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=records_per_file)
    writer.csv(path, resolve_save_mode(rows.sparkSession, path))
