"""Text profiling for a corpus: length, markup, emoji and token statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions import text
from corpuslab.operators import tokens
from corpuslab.operators.cleaning import drop_null_texts
from corpuslab.operators.distributions import frequencies, histogram
from corpuslab.operators.frames import merge_summaries, stack
from corpuslab.settings import TEXT_LENGTH_BINS, TOP_TOKENS, WORD_LENGTH_BINS
from corpuslab.sources.scratch import staged


def with_format_flags(posts: DataFrame) -> DataFrame:
    """Add each text's length, markup and emoji flags, and a single format class."""
    return posts.withColumns(
        {
            "text_length": F.length("text"),
            "has_html": text.has_html("text"),
            "has_markdown": text.has_markdown("text"),
            "has_latex_loose": text.has_latex_loose("text"),
            "has_latex": text.has_latex("text"),
            "has_emoji": text.has_emoji("text"),
            "format_class": text.format_class("text"),
        }
    )


def text_profile(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute length statistics and text counts by markup type for each key. Supports streaming DataFrames.

    Null texts are counted and contribute 0 to the mean length. The markup counts overlap, and any backslash
    counts as LaTeX.
    """
    return (
        with_format_flags(posts)
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS total_texts"),
            F.expr("try_divide(sum(text_length), count(*)) AS avg_length"),
            F.expr("max(text_length) AS max_length"),
            F.expr("min(text_length) AS min_length"),
            F.expr("count_if(has_html) AS html_texts"),
            F.expr("count_if(has_markdown) AS markdown_texts"),
            F.expr("count_if(has_latex_loose) AS latex_texts"),
            F.expr("count_if(has_emoji) AS emoji_texts"),
        )
    )


def full_profile(posts: DataFrame, k: int = TOP_TOKENS) -> DataFrame:
    """Return a one-row ``text_profile`` with the top ``k`` tokens, their counts, and the first ``k`` singletons."""
    ranked_tokens = tokens.top_and_rare_tokens(tokens.count_tokens(posts), k=k)
    agg_template = "sort_array(collect_list(struct(rank, token, n)) FILTER (WHERE kind = '{0}')) AS {0}"
    token_lists = ranked_tokens.selectExpr(
        agg_template.format("top"), agg_template.format("rare")
    )
    token_lists = token_lists.selectExpr(
        "top.token AS top_tokens", "top.n AS top_counts", "rare.token AS rare_tokens"
    )
    return merge_summaries([text_profile(posts), token_lists])


def profile_with_vocabulary(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``text_profile`` with the total and distinct token counts for each key."""
    profile = merge_summaries(
        [text_profile(posts, keys), tokens.vocabulary_size(posts, keys)], keys
    )
    return profile.fillna(0, ["n_tokens", "distinct_tokens"])


def compare_corpora(train: DataFrame, dev: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare two datasets by row count, positive rate and mean length, and count ``dev`` tokens unseen in ``train``.

    Results are grouped by the columns of ``groups``, and every row of ``groups`` appears in the output.
    """
    keys = groups.columns
    summaries = [
        posts.groupBy(*keys).agg(
            F.expr(f"count(*) AS {split}_rows"),
            F.expr(f"count_if(label = 1) / count(*) AS {split}_positive_share"),
            F.expr(f"avg(length(text)) AS {split}_avg_length"),
        )
        for split, posts in (("train", train), ("dev", dev))
    ]
    comparison = merge_summaries(
        [groups, *summaries, tokens.unseen_tokens(train, dev, keys)], keys
    )
    metric_cols = [
        f"{split}_{metric}"
        for metric in ("rows", "positive_share", "avg_length")
        for split in ("train", "dev")
    ]
    comparison = comparison.select(*keys, *metric_cols, "dev_tokens", "unseen_tokens")
    return comparison.fillna(
        0, ["train_rows", "dev_rows", "dev_tokens", "unseen_tokens"]
    )


def format_distribution(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``position``, text count ``n`` and ``share`` per key and format class, including empty classes."""
    classified_df = drop_null_texts(posts).select(
        *keys, text.format_class("text").alias("class"), F.lit(1).alias("n")
    )
    return _unpivot_format_counts(classified_df, keys)


def _unpivot_format_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    agg_template = (
        "struct('{0}' AS name, coalesce(sum(n) FILTER (WHERE class = '{0}'), 0) AS n)"
    )
    agg_exprs = ", ".join(map(agg_template.format, text.FORMAT_CLASSES))
    format_counts = counts.groupBy(*keys).agg(
        F.expr(f"array({agg_exprs}) AS bars"), F.expr("sum(n) AS total")
    )
    return format_counts.selectExpr(
        *keys, "total", "posexplode(bars) AS (position, bar)"
    ).selectExpr(
        *keys,
        "position",
        "bar.name AS format_class",
        "bar.n",
        "try_divide(bar.n, total) AS share",
    )


def text_length_histogram(
    posts: DataFrame, keys: Sequence[str] = (), bins: int = TEXT_LENGTH_BINS
) -> DataFrame:
    """Compute a histogram of text lengths, in code points, for each key."""
    return histogram(frequencies(posts, F.length("text"), keys), bins, keys)


def word_length_histogram(
    posts: DataFrame, keys: Sequence[str] = (), bins: int = WORD_LENGTH_BINS
) -> DataFrame:
    """Compute a histogram of word lengths for each key, counting every occurrence of an alphabetic token."""
    words = posts.select(*keys, F.explode(text.words("text")).alias("word"))
    return histogram(frequencies(words, F.length("word"), keys), bins, keys)


def chart_data(posts: DataFrame, k: int = TOP_TOKENS) -> DataFrame:
    """Return the data for five bar charts as rows of ``(section, position, item, bin_start, bin_end, n)``.

    The sections are ``text_length``, ``top_token``, ``format``, ``top_emoji`` and ``word_length``. The texts are
    scanned twice: once for the three token-based sections, and once for the other two.
    """
    token_counts = staged(
        tokens.count_tokens(posts).drop("first_row_id"), "token-counts"
    )
    word_lengths = frequencies(
        token_counts.where(text.is_word("token")), F.length("token"), weight="n"
    )
    length_format_counts = drop_null_texts(posts).groupBy(
        F.expr("bigint(length(text)) AS value"),
        text.format_class("text").alias("class"),
    )
    length_format_counts = length_format_counts.agg(F.count("*").alias("n"))
    text_lengths = length_format_counts.groupBy("value").agg(F.sum("n").alias("n"))

    def get_top_tokens(candidates: DataFrame) -> DataFrame:
        return tokens.most_frequent_tokens(candidates, k=k).selectExpr(
            "rank - 1 AS position", "token AS item", "n"
        )

    charts = {
        "text_length": histogram(text_lengths, TEXT_LENGTH_BINS).withColumnRenamed(
            "bin", "position"
        ),
        "top_token": get_top_tokens(token_counts),
        "format": _unpivot_format_counts(length_format_counts).selectExpr(
            "position", "format_class AS item", "n"
        ),
        "top_emoji": get_top_tokens(token_counts.where(text.is_emoji("token"))),
        "word_length": histogram(word_lengths, WORD_LENGTH_BINS).withColumnRenamed(
            "bin", "position"
        ),
    }
    combined_df = stack(
        chart.withColumn("section", F.lit(section)) for section, chart in charts.items()
    )
    return combined_df.select(
        "section", "position", "item", "bin_start", "bin_end", "n"
    )
