"""Exploratory profiling of a raw corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.operators.frames import literal_frame, stack
from corpuslab.operators.ordering import top_k_per_group
from corpuslab.settings import HEAD_ROWS

_ENTRY_SCHEMA = "section string, item string, label int, n bigint, place bigint"


def first_rows(posts: DataFrame, n: int = HEAD_ROWS) -> DataFrame:
    """Return the first ``n`` posts in file order, with a zero-based ``position``.

    The row IDs are resolved first so that the other columns are read only from the matching row groups.
    """
    last_id = (
        top_k_per_group(posts.select("row_id"), [], ["row_id"], n)
        .agg(F.max("row_id"))
        .first()[0]
    )
    head_df = top_k_per_group(
        posts.where(F.col("row_id") <= F.lit(last_id)), [], ["row_id"], n
    )
    other_cols = [name for name in posts.columns if name != "row_id"]
    return head_df.select("row_id", F.expr("rank - 1 AS position"), *other_cols)


def column_summary(df: DataFrame) -> DataFrame:
    """Return each column's position, name, data type, row count and non-null count in a single scan."""
    column_stats = [
        F.struct(
            F.lit(position), F.lit(name), F.lit(dtype), F.count("*"), F.count(df[name])
        )
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    summary = df.agg(F.array(*column_stats).alias("entries")).select(
        F.inline("entries")
    )
    return summary.toDF("position", "column_name", "data_type", "n_rows", "n_non_null")


def corpus_outline(posts: DataFrame) -> DataFrame:
    """Profile the corpus in a single scan, returning six sections as ``(section, position, item, label, n)`` rows.

    ``shape`` has the row and column counts, and ``non_null`` the non-null count per column. ``label`` counts rows
    by label, most frequent first; ``language`` by language, in code point order; ``first_seen`` by language,
    including null, in order of first appearance; and ``language_label`` by both. All sections are derived from
    one aggregation by language and label.
    """
    columns = [name for name in posts.columns if name != "row_id"]
    group_stats = posts.groupBy("language", "label").agg(
        F.expr("count(*) AS n"),
        F.expr("min(row_id) AS first_row"),
        F.array(*(F.count(posts[name]) for name in columns)).alias("filled"),
    )
    group_stats = group_stats.withColumns(
        {
            "first_row": F.min("first_row").over(Window.partitionBy("language")),
            "names": F.lit(columns),
        }
    )
    group_entries = group_stats.selectExpr(f"""inline(array_compact(concat(
            transform(filled, (count, i) -> {_section_entry_sql("non_null", item="names[i]", n="count", place="i")}),
            array(
                {_section_entry_sql("shape", item="'rows'")},
                {_section_entry_sql("label", label="label", needs="label")},
                {_section_entry_sql("language", item="language", needs="language")},
                {_section_entry_sql("first_seen", item="language", place="first_row")},
                {_section_entry_sql("language_label", "language", "label", place="first_row", needs="language || label")}
            ))))""")
    default_entries = [
        ("shape", "rows", None, 0, 0),
        ("shape", "columns", None, len(columns), 1),
    ]
    default_entries += [
        ("non_null", name, None, 0, position) for position, name in enumerate(columns)
    ]
    entries = stack(
        [
            group_entries,
            literal_frame(posts.sparkSession, default_entries, _ENTRY_SCHEMA),
        ]
    )
    totals = entries.groupBy("section", "item", "label", "place").agg(
        F.sum("n").alias("n")
    )
    window = Window.partitionBy("section").orderBy(
        "place", "item", F.expr("if(section = 'label', -n, 0)"), "label"
    )
    return totals.select(
        "section", F.row_number().over(window).alias("position"), "item", "label", "n"
    )


def _section_entry_sql(
    section: str,
    item: str = "NULL",
    label: str = "NULL",
    n: str = "n",
    place: str = "0",
    needs: str = "true",
) -> str:
    """Build the SQL struct for a (language, label) group's section entry. It is null when ``needs`` is null."""
    fields = f"'section', '{section}', 'item', string({item}), 'label', int({label})"
    fields += f", 'n', {n}, 'place', bigint({place})"
    return f"if({needs} IS NULL, NULL, named_struct({fields}))"
