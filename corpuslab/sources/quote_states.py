"""Resolve CSV record boundaries from per-block quote state flags.

A quoted field may contain line breaks, so a task reading from the middle of a file cannot tell where records start.
Each block of lines is therefore scanned for both initial states, outside and inside quotes, and a window over the
results resolves the actual state. A block's leading lines are then assigned to the chunk whose last record they complete.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_blocks_to_chunks(block_flags: DataFrame, *order: str) -> DataFrame:
    """Assign each block's prefix of length ``lead`` to chunk ``earlier_piece``, and the rest to ``own_piece``.

    ``block_flags`` has one row per block of a ``path``, with its ``length``, whether it ends inside quotes when
    starting outside them (``opens``) or inside them (``stays_open``), and its prefix length when starting inside
    (``lead_if_open``). Also adds the resolved ``starts_open`` and ``ends_open``, and the block's ``number`` in ``order``.
    """
    file_window = Window.partitionBy("path").orderBy(*order)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A block preserves the quote state, toggles it, or resets it to a fixed value. The state after a block is
    # the value from the most recent reset, with every subsequent toggle applied.
    toggle_count = F.sum(F.expr("int(opens AND NOT stays_open)")).over(file_window)
    states = block_flags.withColumns(
        {"number": F.row_number().over(file_window), "flips": toggle_count}
    )
    last_reset = F.last(
        F.expr("if(opens = stays_open, int(opens) + flips, NULL)"), ignorenulls=True
    ).over(file_window)
    states = states.withColumn(
        "ends_open", (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2 == 1
    )
    states = states.withColumn(
        "starts_open", F.lag("ends_open", default=False).over(file_window)
    )
    states = states.withColumn("lead", F.expr("if(starts_open, lead_if_open, 0)"))
    states = states.withColumn(
        "own_piece", F.expr("if(lead < length OR number = 1, number, NULL)")
    )

    # Leave the rest of an unterminated quoted field unassigned: the open quote is detectable in its chunk without it.
    previous_chunk = F.max("own_piece").over(preceding_window)
    is_unterminated = F.last("ends_open").over(full_window) & (
        previous_chunk == F.max("own_piece").over(full_window)
    )
    return states.withColumn("earlier_piece", F.when(~is_unterminated, previous_chunk))
