"""Readers for file-based datasets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    from_csv,
    get,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    reverse,
    row_number,
    rtrim,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from tillstream.functions.folders import is_overflow_partition, decode_partition_columns
from tillstream.functions.text import csv_fields, empty_to_null, null_to_empty
from tillstream.layouts import Layout
from tillstream.operators.ordered import BLOCK, with_running_totals, cumulative_frame
from tillstream.plans.scratch import materialize
from tillstream.plans.shaping import with_columns_evaluated_once, join_lookup
from tillstream.schema import ddl

# A quote opens a quoted value only at the start of a field; elsewhere, as in `Pizza 12"`, it is a literal.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_folder(
    spark: SparkSession, path: str, layout: Layout, streaming: bool = False
) -> DataFrame:
    """Read a dataset, matching columns by position. For streaming sink output, only committed files are read.

    Partition columns must come last in the read schema. Otherwise Spark would populate them from a
    streaming sink's data files and silently shift the other values.
    """
    data_columns = [name for name in layout.columns if name not in layout.folders]
    schema = ddl(
        {
            layout.title(name): layout.columns[name]
            for name in (*data_columns, *layout.folders)
        }
    )
    reader = (
        (spark.readStream if streaming else spark.read)
        .schema(schema)
        .options(**layout.file_options)
    )
    # Spark infers the line separator from a file's first line break, which is only reliable with a header.
    is_headerless_csv = layout.file_format == "csv" and not layout.header
    if layout.file_format == "csv":
        reader = reader.options(
            multiLine=True, **({"lineSep": "\n"} if is_headerless_csv else {})
        )
    df = (
        reader.load(path, layout.file_format)
        .select(*map(layout.title, layout.columns))
        .toDF(*layout.columns)
    )
    if is_headerless_csv and layout.options.get("ignoreTrailingWhiteSpace") != "false":
        df = _strip_carriage_returns(df, data_columns)
    if not layout.text_folders:
        return df
    # Scan the few overflow rows separately so that partition pruning still applies to the rest.
    is_overflow = is_overflow_partition(layout.text_folders)
    decoded_df = df.filter(is_overflow).withColumns(
        decode_partition_columns(layout.text_folders, layout.carrier)
    )
    return df.filter(~is_overflow).union(decoded_df)


def _strip_carriage_returns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip trailing carriage returns and drop blank lines left by CRLF endings. Assumes trimmed values."""
    is_blank = col(columns[0]).cast("string").eqNullSafe("\r") & (
        concat_ws("", *columns) == "\r"
    )
    string_columns = [
        name for name, dtype in df.dtypes if name in columns and dtype == "string"
    ]
    stripped_columns = {
        name: empty_to_null(rtrim(name, lit("\r"))) for name in string_columns
    }
    return df.filter(~is_blank).withColumns(stripped_columns)


def read_csv_with_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files using each file's own header. All columns are strings; missing values are empty strings."""
    lines = read_csv_lines(spark, path)
    headers = read_headers(lines)
    fields_by_name = headers.select("file_id", posexplode("field_names")).groupBy("col")
    first_occurrences = fields_by_name.agg(
        F.min(struct("file_id", "pos")).alias("place")
    ).orderBy("place")
    names = [row.col for row in first_occurrences.collect()]
    positions = array(*(last_position(lit(name)) for name in names)).cast("array<int>")
    records = join_lookup(
        lines.filter(is_data_line()),
        headers.select("file_id", positions.alias("at")),
        ["file_id"],
    )
    values = (
        null_to_empty(get("fields", col("at")[index])).alias(name)
        for index, name in enumerate(names)
    )
    return with_columns_evaluated_once(
        records, fields=csv_fields(col("line_text"))
    ).select(*values)


def read_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into `field_names`. The result is materialized so that its size is known."""
    header_lines = lines.filter(col("line_no") == 1)
    return materialize(
        header_lines.select(
            "file_id", csv_fields(col("line_text")).alias("field_names")
        ),
        "headers",
    )


def last_position(name: Column) -> Column:
    """Return the zero-based index of the last occurrence of `name` in `field_names`, or null if absent."""
    reverse_position = array_position(reverse("field_names"), name)
    return when(reverse_position > 0, size("field_names") - reverse_position).cast(
        "int"
    )


def is_data_line() -> Column:
    """Return a predicate matching the non-empty lines after a CSV file's header."""
    return (col("line_no") > 1) & (col("line_text") != "")


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each non-empty `line_text` from headerless CSV files using the layout's schema."""
    record = from_csv("line_text", ddl(layout.columns), dict(layout.options))
    return (
        lines.filter(col("line_text") != "")
        .select(record.alias("record"))
        .select("record.*")
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that escape quotes by doubling into `file_id` (the path), `line_no` and `line_text`.

    Quoted values may contain line breaks, which forces Spark's CSV reader to read each file in a single
    task. This reader splits files like plain text instead. For both possible starting states, it computes
    whether each line ends inside a quoted value. Composing these transitions within each split and then
    across splits identifies continuation lines. A record's `line_no` is that of its first line.
    """
    value = col("value")
    has_quote = col("value").contains('"')
    lines = (
        spark.read.options(lineSep="\n", recursiveFileLookup=True)
        .text(path)
        .select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias(BLOCK),
            monotonically_increasing_id().alias("position"),
            (has_quote & ~value.rlike(_COMPLETE_RECORD_PATTERN)).alias(
                "open_if_closed"
            ),
            (
                ~has_quote | ~concat(lit('"'), value).rlike(_COMPLETE_RECORD_PATTERN)
            ).alias("open_if_open"),
            value,
        )
    )
    split_window = Window.partitionBy("file_id", BLOCK).orderBy("position")
    line_states = _with_quote_states(lines, split_window).withColumn(
        "number", row_number().over(split_window)
    )
    lines = materialize(
        line_states.select("file_id", BLOCK, "number", "value", "before", "after"),
        "text-lines",
    )

    file_window = Window.partitionBy("file_id").orderBy(BLOCK)
    splits = lines.groupBy("file_id", BLOCK).agg(
        F.max(struct("number", "after.*")).alias("last")
    )
    split_starts = _with_quote_states(
        splits.select("file_id", BLOCK, "last.*"), file_window
    ).select(
        "file_id",
        BLOCK,
        col("before.open_if_closed").alias("starts_open"),
        (F.sum("number").over(cumulative_frame(file_window)) - col("number")).alias(
            "lines_before"
        ),
    )

    def is_outside_quotes(state_column: str) -> Column:
        states = col(state_column)
        return ~when(col("starts_open"), states["open_if_open"]).otherwise(
            states["open_if_closed"]
        )

    flagged_lines = join_lookup(lines, split_starts, ["file_id", BLOCK]).select(
        "file_id",
        BLOCK,
        (col("lines_before") + col("number")).alias("line_no"),
        "value",
        is_outside_quotes("before").alias("opens"),
        is_outside_quotes("after").alias("closes"),
    )

    is_complete_record = col("opens") & col("closes")
    single_line_records = flagged_lines.filter(is_complete_record).select(
        "file_id", "line_no", "value"
    )
    records = single_line_records.unionByName(
        _merge_multiline_records(flagged_lines.filter(~is_complete_record))
    )
    return records.select(
        "file_id", "line_no", regexp_replace("value", r"\r\z", "").alias("line_text")
    )


def _with_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state `before` and `after` each transition, for both possible initial states.

    A transition preserves, flips or sets the state, so the current state is determined by the last
    value set and the parity of the flips since then.
    """
    if_closed = col("open_if_closed")
    if_open = col("open_if_open")
    is_flipped = col("is_flipped")
    flip_count = F.sum((if_closed & ~if_open).cast("int")).over(
        cumulative_frame(window)
    )
    last_set = last(
        when(if_closed == if_open, if_open != is_flipped), ignorenulls=True
    ).over(cumulative_frame(window))
    initial = {"open_if_closed": lit(False), "open_if_open": lit(True)}
    after = struct(
        *(
            (coalesce("last_set", state) != is_flipped).alias(name)
            for name, state in initial.items()
        )
    )
    before = coalesce(
        lag("after").over(window),
        struct(*(state.alias(name) for name, state in initial.items())),
    )
    annotated_df = transitions.withColumn("is_flipped", flip_count % 2 == 1).withColumn(
        "last_set", last_set
    )
    return annotated_df.withColumn("after", after).withColumn("before", before)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, raising ValueError on an unclosed quote."""
    numbered_lines = with_running_totals(
        lines, ["file_id"], "line_no", record=col("opens").cast("int")
    )
    records = materialize(numbered_lines, "record-pieces").groupBy("file_id", "record")
    line_no = F.min("line_no").alias("line_no")

    if (
        unclosed_record := records.agg(line_no, bool_or("closes").alias("closes"))
        .filter("NOT closes")
        .first()
    ):
        raise ValueError(
            f"unclosed quote in line {unclosed_record.line_no} of {unclosed_record.file_id}"
        )
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))
    return records.agg(
        line_no, array_join(sorted_lines["value"], "\n").alias("value")
    ).drop("record")
