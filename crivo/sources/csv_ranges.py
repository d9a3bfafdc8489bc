"""Convert arbitrary byte ranges of large CSV files into chunks aligned to record boundaries.

A range may end inside a character, a line ending or a quoted field. Each range is therefore summarized independently
for every possible initial parser state, and only a file's small summaries are shuffled to a single task. They
determine where each range's last record ends, and the split point is moved there. A chunk is thus at most one range
plus one record long.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crivo.runtime.frames import with_projection_barrier
from crivo.runtime.scratch import materialize
from crivo.runtime.skew import fits_broadcast, lookup_join, collect_sorted
from crivo.sources import csv_syntax

# Parser states between two bytes, each with a prefix that produces it. In order: a quote would open a field or
# complete an escaped quote; a quote would be a literal character; the parser is inside a quoted field.
_QUOTE_COUNTS, _BARE, _QUOTED = range(3)
_PARSER_STATE_PREFIXES = ("", "x", '"')

# Writing small files lets many tasks read the ranges in parallel, even if a single task wrote them.
_SMALL_FILE_WRITE_OPTIONS = {"maxRecordsPerFile": 8}
_LARGE_RANGE_BYTES = 64 * 1024


def ranges_to_chunks(ranges_df: DataFrame, range_bytes: int) -> DataFrame:
    """Convert byte ranges into chunks of complete records.

    Concatenating ``content`` in ``block`` order must reproduce each file exactly. Each range is about ``range_bytes``
    long and must contain at least four bytes, unless it ends a line or the file.
    """
    write_options = (
        _SMALL_FILE_WRITE_OPTIONS if range_bytes >= _LARGE_RANGE_BYTES else {}
    )
    staged_df = materialize(ranges_df, bulky=True, **write_options)
    dialects_df = materialize(_detect_dialects(staged_df))
    content = F.col("content")
    bom = csv_syntax.BYTE_ORDER_MARK
    has_bom = F.expr("block = first_block AND encoding = 'utf-8'") & F.startswith(
        content, F.lit(bom)
    )
    enriched_df = lookup_join(
        staged_df, dialects_df, ["file_path"], "inner", fits_broadcast(dialects_df)
    ).withColumn(
        "content",
        F.when(has_bom, F.substr(content, F.lit(len(bom) + 1))).otherwise(content),
    )
    boundaries_df = _find_record_boundaries(
        enriched_df, most_ranges=dialects_df.agg(F.max("ranges")).first()[0] or 0
    )
    return _with_header_and_offsets(
        materialize(
            _reassemble_records(enriched_df, boundaries_df), bulky=True, **write_options
        )
    )


def _block_order_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("block")


def _decode_latin1(content: Column) -> Column:
    """Decode one character per byte. All supported encodings share the bytes for quotes, delimiters and newlines."""
    return F.decode(content, "ISO-8859-1")


def _detect_dialects(ranges_df: DataFrame) -> DataFrame:
    """Return each file's ``encoding``, ``delimiter``, ``first_block`` and number of ``ranges``."""
    content = F.col("content")

    def extract_bytes(data: Column, pattern: str) -> Column:
        return F.encode(
            F.regexp_extract(_decode_latin1(data), pattern, 0), "ISO-8859-1"
        )

    # Leading and trailing bytes may belong to a UTF-8 character that is split across ranges.
    boundary_columns = {
        "head": extract_bytes(F.substring(content, 1, 3), r"\A[\x80-\xBF]*"),
        "tail": extract_bytes(
            F.substring(content, -4, 4), r"[\xC0-\xFF][\x80-\xBF]*\z"
        ),
        "line": csv_syntax.extract_first_line(content),
    }
    inner_bytes = F.expr(
        "substring(content, length(head) + 1, length(content) - length(head) - length(tail))"
    )
    flags_df = ranges_df.withColumns(boundary_columns).select(
        "file_path",
        "block",
        "head",
        "tail",
        csv_syntax.is_utf8(inner_bytes).alias("is_utf8"),
        csv_syntax.is_cp1252(content).alias("is_cp1252"),
        F.array(*csv_syntax.count_delimiters(F.col("line"))).alias("delimiters"),
        F.expr("length(line) < length(content) AS ends_line"),
    )
    valid_start = (F.row_number().over(_block_order_window()) > 1) | (
        F.length("head") == 0
    )
    valid_end = csv_syntax.is_utf8(
        F.concat(
            "tail", F.coalesce(F.lead("head").over(_block_order_window()), F.lit(b""))
        )
    )
    line_no = F.count_if("ends_line").over(
        _block_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    validated_df = flags_df.withColumns(
        {"is_utf8": F.col("is_utf8") & valid_start & valid_end, "line_no": line_no}
    )

    delimiter_indices = range(len(csv_syntax.DELIMITERS))
    first_line_counts = (
        F.sum(F.when(F.col("line_no") == 0, F.col("delimiters")[i]))
        for i in delimiter_indices
    )
    return validated_df.groupBy("file_path").agg(
        csv_syntax.encoding_name(F.every("is_utf8"), F.every("is_cp1252")).alias(
            "encoding"
        ),
        csv_syntax.most_frequent_delimiter(first_line_counts).alias("delimiter"),
        F.min("block").alias("first_block"),
        F.count("*").alias("ranges"),
    )


def _find_record_boundaries(ranges_df: DataFrame, most_ranges: int) -> DataFrame:
    """Return each range's starting chunk (``piece_no``) and the offset after which the next starts (``cut``), if any.

    Also return two per-file values: whether a quote is left ``unclosed``, and ``header_piece``, the last chunk needed
    to read the header.
    """

    def build_transition(remainder: Column) -> Column:
        state = (
            F.when(~csv_syntax.is_well_formed(remainder), _QUOTED)
            .when(csv_syntax.is_well_formed(F.concat(remainder, F.lit('"'))), _BARE)
            .otherwise(_QUOTE_COUNTS)
        )
        split_offset = F.length("content") - F.length(remainder)
        return F.struct(
            F.when(split_offset > 0, split_offset).alias("cut"), state.alias("state")
        )

    remainders = F.transform(
        F.lit(list(_PARSER_STATE_PREFIXES)),
        lambda prefix: csv_syntax.trailing_partial_record(F.concat(prefix, "text")),
    )
    transitions_df = ranges_df.withColumn(
        "text", _decode_latin1(F.col("content"))
    ).select(
        "file_path",
        "block",
        F.transform(remainders, build_transition).alias("outcomes"),
        F.regexp_instr("text", F.lit(r"[^\r\n]")).alias("first_text"),
    )
    # Prefix scan over the state transitions: each step doubles the number of ranges that ``leads_to`` covers.
    states_df = with_projection_barrier(transitions_df, "outcomes").withColumn(
        "leads_to", F.col("outcomes.state")
    )
    for step in range(max(most_ranges - 1, 0).bit_length()):
        lagged_df = states_df.withColumn(
            "earlier", F.lag("leads_to", 2**step).over(_block_order_window())
        )
        states_df = lagged_df.withColumn(
            "leads_to",
            F.expr("coalesce(transform(earlier, at -> leads_to[at]), leads_to)"),
        )

    file_window = Window.partitionBy("file_path")
    first_nonblank_chunk = F.expr(
        "min(if(first_text > 0, piece_no + if(first_text > cut, 1, 0), NULL))"
    )
    return (
        states_df.withColumn("end_state", F.col("leads_to")[_QUOTE_COUNTS])
        .withColumn(
            "cut",
            F.col("outcomes.cut")[
                F.lag("end_state", 1, _QUOTE_COUNTS).over(_block_order_window())
            ],
        )
        .withColumn(
            "piece_no",
            F.count("cut").over(
                _block_order_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(
            "file_path",
            "block",
            "piece_no",
            "cut",
            (F.max_by("end_state", "block").over(file_window) == _QUOTED).alias(
                "unclosed"
            ),
            first_nonblank_chunk.over(file_window).alias("header_piece"),
        )
    )


def _reassemble_records(ranges_df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    split_expr = "if(cut IS NULL, array(content), array(substring(content, 1, cut), substring(content, cut + 1)))"
    parts_df = (
        lookup_join(ranges_df, boundaries_df, ["file_path", "block"], "inner")
        .selectExpr("*", f"posexplode({split_expr}) AS (half, part)")
        .withColumn("piece_no", F.col("piece_no") + F.col("half"))
    )
    # An unclosed quote would put the rest of the file in one chunk. Such files yield only a header and no records.
    filtered_df = parts_df.filter(
        "length(part) > 0 AND (NOT unclosed OR piece_no <= header_piece)"
    )
    content = F.array_join(
        collect_sorted(F.col("part").cast("string"), "block"), ""
    ).cast("binary")
    chunks_df = filtered_df.groupBy(
        "file_path", "piece_no", "encoding", "delimiter", "unclosed"
    ).agg(content.alias("content"))
    return chunks_df.withColumn(
        "text", csv_syntax.decode(F.col("content"), F.col("encoding"))
    ).drop("content")


def _with_header_and_offsets(chunks_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` and ``malformed`` flag, and each chunk's ``first_record`` offset."""
    headers_df = (
        chunks_df.withColumn("header", csv_syntax.parse_header("text"))
        .groupBy("file_path")
        .agg(
            F.min_by("header", F.struct(F.size("header") == 0, "piece_no")).alias(
                "header"
            )
        )
    )
    is_malformed = F.col("unclosed") | ~csv_syntax.is_well_formed(
        "text", F.size("header")
    )
    chunk_stats_df = lookup_join(chunks_df, headers_df, ["file_path"]).select(
        "file_path",
        "piece_no",
        "header",
        is_malformed.alias("broken"),
        F.size(csv_syntax.records("text")).alias("records"),
    )
    file_window = Window.partitionBy("file_path")
    offsets_df = chunk_stats_df.withColumns(
        {
            "malformed": F.bool_or("broken").over(file_window),
            "first_record": F.sum("records").over(file_window.orderBy("piece_no"))
            - F.col("records"),
        }
    )
    return lookup_join(chunks_df, offsets_df, ["file_path", "piece_no"])
