"""Split large CSV files that only Spark can read into chunks that are each a complete CSV file.

These files are read as lines without byte offsets, so building the chunks requires shuffling their text. Files that
executors can open directly use ``byte_ranges`` instead, which avoids that shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.csv_text import (
    ends_inside_quotes,
    first_record,
    first_record_length,
)
from corpuslab.operators.lookup import lookup_join
from corpuslab.sources.quote_states import assign_blocks_to_chunks
from corpuslab.sources.scratch import staged

LINES_PER_BLOCK = 1 << 15


def split_into_chunks(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Group a text scan ``(path, split_start, line)`` into chunks ``(path, piece, content)`` numbered in file order."""
    blocks = staged(_blocks(lines, lines_per_block), "csv-blocks")
    join_keys = ["path", "split_start", "block"]
    assignments = assign_blocks_to_chunks(blocks.drop("text"), *join_keys[1:]).select(
        *join_keys, "number", "lead", "own_piece", "earlier_piece"
    )
    assigned_blocks = lookup_join(blocks, assignments, join_keys)
    fragments = assigned_blocks.selectExpr(
        "path",
        "number",
        """inline(array(
            struct(earlier_piece AS piece, left(text, lead) AS text),
            struct(own_piece AS piece, substr(text, lead + 1) AS text)))""",
    ).where("piece IS NOT NULL")
    content = F.expr(
        "array_join(sort_array(collect_list(struct(number, text))).text, '') AS content"
    )
    return _prepend_header(
        staged(fragments.groupBy("path", "piece").agg(content), "csv-pieces")
    )


def _blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    indexed_lines = lines.withColumn("serial", F.monotonically_increasing_id())
    blocks = indexed_lines.groupBy(
        "path", "split_start", F.expr(f"serial div {lines_per_block} AS block")
    ).agg(
        F.expr(
            r"array_join(sort_array(collect_list(struct(serial, line))).line, '\n') || '\n' AS text"
        )
    )
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    return blocks.withColumns(
        {
            "opens": ends_inside_quotes("text"),
            "stays_open": ends_inside_quotes(quote_prefixed_text),
            "lead_if_open": first_record_length(quote_prefixed_text) - 1,
            "length": F.length("text"),
        }
    )


def _prepend_header(chunks: DataFrame) -> DataFrame:
    first_records = chunks.select(
        "path", "piece", first_record("content").alias("record")
    )
    headers = first_records.groupBy("path").agg(
        F.expr("min(if(record = '', NULL, struct(piece, record))) AS header")
    )
    headers = staged(
        headers.selectExpr("path", "header.piece AS first", "header.record AS header"),
        "csv-headers",
    )
    return lookup_join(chunks, headers, ["path"]).selectExpr(
        "path",
        "piece",
        r"if(piece > first, header || '\r\n' || content, content) AS content",
    )
