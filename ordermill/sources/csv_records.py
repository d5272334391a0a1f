"""Split CSV files into records in parallel, regardless of file size.

A line break ends a record only outside quotes, and a task that starts mid-file does not know the
quote state. That is why Spark's CSV source reads a multiline file in a single task. Instead:

1. :func:`store_blocks` scans the files as splittable text and groups their lines into blocks. It
   records each block's end state for both possible start states: outside and inside quotes.
2. :func:`compute_block_offsets` resolves each block's actual start state from this metadata alone.
3. :func:`extract_records` splits each block independently and reassembles the few records that
   span blocks.

The text is shuffled once, in step 1. Blocks are bucketed to match that shuffle, so later joins
shuffle only the metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import session_settings
from ordermill.sources.buckets import (
    shuffle_aligned_bucket_count,
    read_bucketed,
    write_in_place,
)
from ordermill.sources.landing import FILE_KEY, parse_file_uri

# About a megabyte of order lines.
LINES_PER_BLOCK = 4_096
# Rows this large need small row groups, since Spark reads a whole row group at once.
_BLOCK_FILE_OPTIONS = {
    "parquet.block.row.count.limit": "16",
    "parquet.enable.dictionary": "false",
}

# A quote opens a field only at the field's start and is literal elsewhere. Possessive quantifiers
# avoid backtracking and stack growth on long fields.
_OPEN_FIELD = r'(?<![^,\n])"(?:[^"]+|"")*+'
_FIELDS = rf'(?:[^"\n]+|{_OPEN_FIELD}"(?=,|\r?\n)|(?<=[^,\n])")*+'
_COMPLETE_RECORD = rf"^{_FIELDS}\n\z"
_OPEN_RECORD = rf"^{_FIELDS}{_OPEN_FIELD}\z"
# Match the next complete record, or else the remaining text as a single fragment.
_NEXT_RECORD_OR_REST = rf"(?s)({_FIELDS}\n|.+)"
# As above, but a remainder with invalid quoting yields an empty fragment instead of being copied.
_NEXT_RECORD_OR_OPEN_REST = rf"(?s)({_FIELDS}(?:\n|{_OPEN_FIELD}\z))|.+"
_NEXT_FIELD = r'("(?:[^"]+|"")*+"|[^,]*),'


def store_blocks(
    text: DataFrame, path: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Group the lines of a text scan into blocks and store each with both possible end states."""
    lines = text.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS offset",
        "monotonically_increasing_id() AS line_id",
        "value",
    )
    block_key = F.expr(
        f"struct(offset, line_id div {lines_per_block} AS bundle, size, uri) AS block"
    )
    blocks = (
        lines.select(
            block_key, "line_id", "value", F.is_valid_utf8("value").alias("valid")
        )
        .groupBy("block")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("count_if(NOT valid) AS bad_lines"),
            F.expr(
                "min(line_id) FILTER (WHERE NOT valid) - min(line_id) AS lines_before_bad"
            ),
            F.expr("sort_array(collect_list(struct(line_id, value))).value AS lines"),
        )
        .withColumn("text", F.concat(F.array_join("lines", "\n"), F.lit("\n")))
        .withColumn(
            "content", F.regexp_extract_all("text", F.lit(_NEXT_RECORD_OR_REST))
        )
        .withColumns({"outside": _pieces(F.lit(False)), "inside": _pieces(F.lit(True))})
        .select(
            *("block", "line_count", "bad_lines", "lines_before_bad", "content"),
            *(
                _block_end_state(F.col(state)).alias(state)
                for state in ("outside", "inside")
            ),
        )
    )
    spark = text.sparkSession
    buckets = shuffle_aligned_bucket_count(text.sparkSession)
    with session_settings(spark, _BLOCK_FILE_OPTIONS):
        write_in_place(blocks, path, ["block"], buckets, ["block"])
    return read_bucketed(spark, path, blocks.schema.toNullable(), ["block"], buckets)


def _pieces(begins_quoted: Column) -> Column:
    """Return a block's fragments, excluding empty lines.

    ``content`` is already split for the common case where the block starts outside quotes.
    """
    quoted_text = F.concat(F.lit('"'), F.array_join("content", ""))
    reparsed = F.regexp_extract_all(quoted_text, F.lit(_NEXT_RECORD_OR_OPEN_REST))
    fragments = F.when(begins_quoted, reparsed).otherwise(F.col("content"))
    return F.array_remove(F.array_remove(fragments, "\n"), "\r\n")


def _block_end_state(fragments: Column) -> Column:
    """Return the fragment count and whether the last one ends inside quotes or is malformed."""
    last_fragment = F.coalesce(F.try_element_at(fragments, F.lit(-1)), F.lit("\n"))
    ends_quoted = last_fragment.rlike(_OPEN_RECORD)
    return F.struct(
        F.size(fragments).alias("pieces"),
        ends_quoted.alias("ends_quoted"),
        (~ends_quoted & ~last_fragment.rlike(_COMPLETE_RECORD)).alias("broken"),
    )


def compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each block's record offset and quote state without reading its content.

    ``first_record`` is the position of the record in which the block begins; the header is at 0.
    All blocks of a file with invalid quoting or invalid UTF-8 are marked ``broken``. This keeps an
    unmatched quote from merging the rest of a file into one record.
    """
    file_window = Window.partitionBy(*FILE_KEY).orderBy("part", "block")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A block preserves the quote state, flips it, or resets it to a fixed value. The state thus
    # follows from the last reset and the parity of flips since: two window aggregates, no loop.
    flips = F.expr("count_if(outside.ends_quoted AND NOT inside.ends_quoted)").over(
        preceding
    )
    is_reset = F.expr("outside.ends_quoted = inside.ends_quoted")
    last_reset = F.last(
        F.when(is_reset, F.expr("inside.ends_quoted != flipped")), ignorenulls=True
    )
    resolved = (
        blocks.withColumns(parse_file_uri(F.col("block.uri")))
        .withColumn("flipped", flips % 2 == 1)
        .withColumn("settled", last_reset.over(preceding))
        .withColumn("begins_quoted", F.expr("coalesce(settled, false) != flipped"))
        .withColumn("actual", F.expr("if(begins_quoted, inside, outside)"))
        .select("*", "actual.*")
    )
    records_begun = F.expr("pieces - int(begins_quoted)")
    is_same_part = F.lag("block.uri").over(file_window) == F.col("block.uri")
    first_line = F.zeroifnull(F.sum("line_count").over(preceding)) + 1
    is_unclosed = F.last("ends_quoted").over(whole_file)
    return resolved.select(
        *FILE_KEY,
        *(
            "part",
            "block",
            "line_count",
            "bad_lines",
            "pieces",
            "begins_quoted",
            "ends_quoted",
        ),
        (first_line + F.col("lines_before_bad")).alias("first_bad_line"),
        F.when(is_same_part, 0).otherwise(F.col("block.size")).alias("byte_count"),
        records_begun.alias("records_begun"),
        (F.sum(records_begun).over(file_window) - F.col("pieces")).alias(
            "first_record"
        ),
        (
            F.expr("bool_or(broken OR bad_lines > 0)").over(whole_file) | is_unclosed
        ).alias("broken"),
    )


def extract_records(
    blocks: DataFrame, offsets: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the ``text`` and ``record_pos`` of each record in the blocks listed in ``offsets``.

    ``carry`` lists extra ``offsets`` columns to keep. Only records that span blocks are shuffled.
    """
    record_cols = [*FILE_KEY, "record_pos", *carry]
    complete = (
        _split_into_fragments(blocks, offsets)
        .filter("NOT partial")
        .select(*record_cols, "text")
    )
    partial = _split_into_fragments(
        blocks, offsets.filter("begins_quoted OR ends_quoted")
    ).filter("partial")
    return complete.unionByName(_concat_fragments(partial, record_cols))


def extract_headers(blocks: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the ``text`` of the first record of each file with valid quoting and encoding."""
    header_offsets = offsets.filter("first_record = 0 AND pieces > 0 AND NOT broken")
    return _concat_fragments(
        _split_into_fragments(blocks, header_offsets).filter("record_pos = 0"), FILE_KEY
    )


def _split_into_fragments(blocks: DataFrame, offsets: DataFrame) -> DataFrame:
    """Explode blocks into one row per fragment, flagged ``partial`` if its record spans blocks."""
    is_continued = F.expr("begins_quoted AND pos = 0")
    return (
        offsets.join(blocks.select("block", "content"), "block")
        .select(
            *offsets.columns,
            F.posexplode(_pieces(F.col("begins_quoted"))).alias("pos", "text"),
        )
        .withColumns(
            {
                "record_pos": F.expr("first_record + pos"),
                "partial": is_continued | F.expr("ends_quoted AND pos = pieces - 1"),
                "text": F.when(is_continued, F.substr("text", F.lit(2))).otherwise(
                    F.col("text")
                ),
            }
        )
    )


def _concat_fragments(fragments: DataFrame, group_by: Sequence[str]) -> DataFrame:
    sorted_texts = F.expr("sort_array(collect_list(struct(part, block, text))).text")
    return fragments.groupBy(*group_by).agg(
        F.array_join(sorted_texts, "").alias("text")
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Split each record's ``text`` into a ``fields`` array of unquoted values."""
    line = F.col("line")
    tokens = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD))
    fields = F.when(line.contains('"'), F.transform(tokens, _unquote)).otherwise(
        F.split(line, ",")
    )
    strip_newline_sql = r"left(text, length(text) - if(endswith(text, '\r\n'), 2, 1))"
    return records.withColumn("line", F.expr(strip_newline_sql)).withColumn(
        "fields", fields
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
