"""Find benchmark passages in training documents, and remove either the passages or the documents.

Both sides are normalised the same way: ASCII letters are lowercased, and words are split on non-alphanumeric ASCII
characters. Only a Bloom filter of the benchmark's windows is broadcast, so the corpus is scanned once without a
shuffle. The few candidate windows are then verified by exact text match. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.documents import (
    apply_text_edits,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from corpuslab.llm.expressions import (
    ascii_lower,
    remove_at_positions,
    index_range,
    let,
    matches,
)
from corpuslab.llm.joins import MAX_BROADCAST_BYTES, skew_join_corpus
from corpuslab.operators.frames import stack
from corpuslab.sources.scratch import staged

WINDOW_WORDS = 10

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Blocked Bloom filter: the hash selects a slot, and the six hash bits at each of these offsets select a bit within it.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)
_BYTES_PER_SLOT = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Match every document against the windows of ``benchmark``, a table of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. The Bloom filter
    uses at most ``max_bytes`` regardless of benchmark size. A fuller filter only yields more false positives to verify:
    about 3% with eight million windows at the default size.

    Returns one row per document: ``key``, ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions of the words in
    any matched window) and ``item_ids`` (sorted strings). Rows with the same id and text count as one document. Null
    and empty texts have no words, in either input. Items with a null id produce matches but are not listed, and
    duplicate item ids are listed once.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = staged(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    lengths = sorted(windows.agg(F.collect_set("length")).first()[0]) or [window_words]
    candidates = staged(
        _scan(documents, windows, lengths, max(max_bytes // _BYTES_PER_SLOT, 1)),
        "proposed-windows",
    )

    window_items = staged(
        windows.groupBy("wording").agg(F.collect_set("item_id").alias("item_ids")),
        "window-items",
    )
    verified = skew_join_corpus(
        candidates.where("wording IS NOT NULL"), window_items, "wording"
    )
    verified = verified.withColumn(
        "hit_words", F.expr("sequence(start, start + length - 1)")
    )
    hits = stack([verified, candidates.where("start = 0")])

    def merge_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
            name
        )

    report = hits.groupBy("key", "n_words").agg(
        merge_arrays("hit_words"), merge_arrays("item_ids")
    )
    return report.select("key", "key.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``documents`` that contain no benchmark window."""
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, window_words).where(
            "size(hit_words) > 0"
        ),
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each matched word and its trailing separators, preserving all rows and the rest of each text."""

    def remove_words(text: Column, positions: Column) -> dict[str, Column]:
        leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
        clean_words = remove_at_positions(
            matches(text, f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), positions
        )
        return {
            "text": F.when(positions.isNull(), text).otherwise(
                F.concat(leading_separators, F.array_join(clean_words, ""))
            )
        }

    report = find_contamination(documents, benchmark, window_words)
    return apply_text_edits(
        documents,
        report.where("size(hit_words) > 0").selectExpr("key", "hit_words AS places"),
        remove_words,
    )


def _extract_words(text: Column) -> Column:
    return matches(ascii_lower(text), f"[^{_SEPARATORS}]+")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def sliding_windows(words: Column) -> Column:
        n_windows = F.greatest(
            F.size(words) - window_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            index_range(n_windows),
            lambda start: F.slice(words, start + 1, window_words),
        )

    windows = F.explode(let(_extract_words(text_or_empty(benchmark)), sliding_windows))
    rows = benchmark.select(benchmark["item_id"].cast("string"), windows.alias("words"))
    derived_columns = {
        "hash": F.xxhash64("words"),
        "length": F.size("words"),
        "wording": F.array_join("words", " "),
    }
    return rows.withColumns(derived_columns).drop("words")


def _bloom_filter_columns(n_slots: int) -> dict[str, Column]:
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    return {"slot": F.pmod("hash", F.lit(n_slots)), "bits": F.expr(bits)}


def _scan(
    documents: DataFrame, windows: DataFrame, lengths: list[int], n_slots: int
) -> DataFrame:
    """Return the document windows that pass the Bloom filter, with their text in ``wording``.

    Each document's first window is always included, with a null ``wording`` if it is not a candidate.
    """
    bloom_filter = (
        windows.withColumns(_bloom_filter_columns(n_slots))
        .groupBy("slot")
        .agg(F.bit_or("bits").alias("held"))
    )
    is_candidate = F.expr("held & bits = bits")

    start, length = F.col("start"), F.col("length")
    window = F.slice("words", start + 1, length)
    candidates = (
        select_keyed_texts(documents)
        .select("key", _extract_words(F.col("text")).alias("words"))
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn(
            "start",
            F.explode(index_range(F.greatest(F.size("words") - length + 1, F.lit(1)))),
        )
        .withColumn("hash", F.when(length <= F.size("words"), F.xxhash64(window)))
        .withColumns(_bloom_filter_columns(n_slots))
        .join(F.broadcast(bloom_filter), "slot", "left")
        .where(is_candidate | (start == 0))
    )
    window_text = F.when(is_candidate, F.array_join(window, " "))
    n_words = F.size("words").cast("bigint")
    return candidates.select(
        "key", n_words.alias("n_words"), "start", "length", window_text.alias("wording")
    )
