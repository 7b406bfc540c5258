"""Extract collocations: phrases that occur frequently relative to their constituent parts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm import de_bruijn
from corpuslab.llm.de_bruijn import gram_prefix, gram_suffix
from corpuslab.llm.documents import eager
from corpuslab.llm.joins import skew_join
from corpuslab.operators.ordering import top_k_per_group
from corpuslab.sources.scratch import staged

PHRASES_PER_LANGUAGE = 2000
SUBSUMPTION_PERCENT = 80
# Maximum score, reached when a phrase's parts only ever occur together.
SCORE_SCALE = 1_000_000


def score_phrases(
    counts_df: DataFrame, absorbed_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score phrases of two or more words from a materialized ``PhraseGraph.counts``.

    Each two-way split of a phrase is scored by the Dice coefficient of its parts (``left_count`` and ``right_count``),
    scaled by ``SCORE_SCALE`` and rounded down. ``score`` is the minimum over splits; ties use the earliest split.
    A phrase is dropped as subsumed if one longer phrase accounts for at least ``absorbed_percent`` percent of its
    occurrences. The arithmetic is exact for any counts.
    """
    length, split_pos = F.col("length"), F.col("cut")
    # Checking one-word extensions is enough: if any longer phrase subsumes this one, so does one of those.
    subgram = F.explode(
        F.array(gram_prefix(length - 1), gram_suffix(length - 1))
    ).alias("gram")
    extensions_df = (
        counts_df.where(length > 2)
        .select(subgram, "count")
        .groupBy("gram")
        .agg(F.max("count").alias("extended"))
    )
    phrases_df = counts_df.where(length > 1).join(extensions_df, "gram", "left")
    phrases_df = phrases_df.where(
        f"extended IS NULL OR 100 * {_cast_to_decimal_sql('extended')} < {absorbed_percent} * {_cast_to_decimal_sql('count')}"
    )

    splits_df = phrases_df.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), length - 1))
    )
    splits_df = staged(
        splits_df.withColumns(
            {"left": gram_prefix(split_pos), "right": gram_suffix(length - split_pos)}
        ),
        "phrase-cuts",
    )
    joined_df = splits_df
    for side in ("left", "right"):
        joined_df = skew_join(
            joined_df,
            counts_df.select("gram", "count").toDF(side, f"{side}_count"),
            side,
            same_keys=splits_df,
        )
    dice_sql = f"{2 * SCORE_SCALE} * {_cast_to_decimal_sql('count')} DIV ({_cast_to_decimal_sql('left_count')} + right_count)"
    min_score_split = F.expr(
        f"min(struct({dice_sql} AS score, cut, left_count, right_count)) AS weakest"
    )
    return (
        joined_df.groupBy("id", "gram", "count")
        .agg(min_score_split)
        .select("id", "gram", "count", "weakest.*")
    )


@eager
def find_collocations(
    documents: DataFrame,
    max_words: int = de_bruijn.ORDER,
    min_count: int = de_bruijn.MIN_COUNT,
    absorbed_percent: int = SUBSUMPTION_PERCENT,
    per_language: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """Return the top phrases per language with at most ``max_words`` words and at least ``min_count`` occurrences.

    Output columns: ``lang``, ``rank`` (1-based), ``phrase``, ``count``, ``left_count``, ``right_count``, ``n_words``
    (the language's total), ``score`` (see ``score_phrases``) and ``passage``. For a phrase of ``max_words`` words,
    ``passage`` is the compacted graph path containing it, such as a line of boilerplate; otherwise it is the phrase
    itself. Score ties are broken by descending count, then by the phrase's bytes.

    Phrases never span punctuation or line breaks. Overlapping occurrences and duplicate rows are all counted.
    A null or missing ``lang`` becomes "und". Null and empty texts are ignored; languages without phrases have no rows.
    """
    graph = de_bruijn.build_phrase_graph(documents, max_words, min_count)
    scored_df = score_phrases(staged(graph.counts(), "phrase-counts"), absorbed_percent)
    sort_keys = [F.desc("score"), F.desc("count"), "gram"]
    top_phrases_df = top_k_per_group(
        scored_df.withColumn("tag", gram_prefix(0)), ["tag"], sort_keys, per_language
    )
    totals_df = graph.table.where("length = 0").selectExpr(
        "gram AS tag", "count AS n_words"
    )
    passages_df = graph.paths.select("id", de_bruijn.gram_text().alias("passage"))
    enriched_df = top_phrases_df.join(totals_df, "tag").join(passages_df, "id", "left")
    return enriched_df.select(
        de_bruijn.gram_language().alias("lang"),
        F.col("rank").cast("bigint"),
        de_bruijn.gram_text().alias("phrase"),
        *("count", "left_count", "right_count", "n_words", "score"),
        F.coalesce("passage", de_bruijn.gram_text()).alias("passage"),
    )


def _cast_to_decimal_sql(expr: str) -> str:
    return f"CAST({expr} AS decimal(19, 0))"
