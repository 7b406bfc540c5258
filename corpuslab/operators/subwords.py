"""WordPiece-style encoding of texts as ids from a subword vocabulary ``(piece_id, piece)``, for neural classifiers.

Each token is segmented left to right by greedy longest match; pieces after the first are looked up with the
prefix ``##``. A token that is too long or cannot be fully segmented becomes a single unknown piece.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.text import tokenize
from corpuslab.operators.cleaning import drop_null_texts
from corpuslab.operators.lookup import fits_broadcast, lookup_join
from corpuslab.settings import MAX_TOKENS
from corpuslab.sources.scratch import staged

PADDING_ID = 0
UNKNOWN_ID = 1
START_ID = 2
END_ID = 3
CONTINUATION_PREFIX = "##"
MAX_TOKEN_LENGTH = 100

_TOKEN_CACHE_SIZE = 1 << 18


def split_into_subwords(
    posts: DataFrame, vocabulary: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_id``, ``columns``, the token count and the untruncated ``pieces`` of each post with non-null text.

    If the vocabulary fits within the broadcast limit, it is broadcast to avoid a shuffle. Otherwise it stays
    distributed and is joined.
    """
    posts = drop_null_texts(posts).select("row_id", *columns, "text")
    segment = (
        _segment_with_broadcast if fits_broadcast(vocabulary) else _segment_with_join
    )
    return segment(posts, vocabulary).select("row_id", *columns, "n_tokens", "pieces")


def encode(
    posts: DataFrame,
    vocabulary: DataFrame,
    columns: Sequence[str] = (),
    seq_length: int = MAX_TOKENS,
) -> DataFrame:
    """Encode each post as ``seq_length`` ``input_ids`` (start, pieces, end, padding) with an ``attention_mask``."""
    unpadded_df = split_into_subwords(posts, vocabulary, columns).withColumn(
        "ids",
        F.expr(
            f"concat(array({START_ID}L), slice(pieces, 1, {seq_length - 2}), array({END_ID}L))"
        ),
    )
    return unpadded_df.selectExpr(
        "row_id",
        *columns,
        f"concat(ids, array_repeat({PADDING_ID}L, {seq_length} - size(ids))) AS input_ids",
        f"concat(array_repeat(1, size(ids)), array_repeat(0, {seq_length} - size(ids))) AS attention_mask",
    )


def coverage(
    posts: DataFrame,
    vocabulary: DataFrame,
    keys: Sequence[str] = (),
    seq_length: int = MAX_TOKENS,
) -> DataFrame:
    """Compute out-of-vocabulary and truncation counts per key for an encoding of ``seq_length`` ids."""
    max_pieces = seq_length - 2
    return (
        split_into_subwords(posts, vocabulary, keys)
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_texts"),
            F.expr("sum(n_tokens) AS n_tokens"),
            F.expr("sum(size(pieces)) AS n_pieces"),
            F.expr(
                f"sum(size(pieces) - size(array_remove(pieces, {UNKNOWN_ID}L))) AS unknown_pieces"
            ),
            F.expr(f"count_if(size(pieces) > {max_pieces}) AS truncated_texts"),
            F.expr(f"sum(greatest(size(pieces) - {max_pieces}, 0)) AS lost_pieces"),
        )
    )


def _segment_token(
    token: str, piece_to_id: Mapping[str, int], max_piece_length: int
) -> list[int]:
    piece_ids, start = [], 0
    while start < len(token):
        prefix = CONTINUATION_PREFIX if start else ""
        for end in range(min(len(token), start + max_piece_length), start, -1):
            if (piece_id := piece_to_id.get(prefix + token[start:end])) is not None:
                break
        else:
            return [UNKNOWN_ID]
        piece_ids.append(piece_id)
        start = end
    return piece_ids


def _segment_with_broadcast(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    vocab_data = vocabulary.select("piece", "piece_id").toArrow().to_pydict()
    max_piece_length = max(map(len, vocab_data["piece"]), default=0)
    vocab_broadcast = posts.sparkSession.sparkContext.broadcast(
        dict(zip(vocab_data["piece"], vocab_data["piece_id"]))
    )

    @F.arrow_udf("array<bigint>")
    def encode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_to_id = vocab_broadcast.value
        segment = lru_cache(_TOKEN_CACHE_SIZE)(
            lambda token: _segment_token(token, piece_to_id, max_piece_length)
        )
        for batch in batches:
            tokens = batch.flatten().dictionary_encode()
            distinct_tokens = tokens.dictionary.to_numpy(zero_copy_only=False)
            token_pieces = [
                segment(token) if len(token) <= MAX_TOKEN_LENGTH else [UNKNOWN_ID]
                for token in distinct_tokens
            ]
            ids_per_token = pa.array(token_pieces, pa.list_(pa.int64())).take(
                tokens.indices
            )
            text_offsets = pc.subtract(batch.offsets, batch.offsets[0])
            yield pa.ListArray.from_arrays(
                ids_per_token.offsets.take(text_offsets), ids_per_token.values
            )

    tokenized_df = posts.withColumn("tokens", tokenize("text"))
    return tokenized_df.withColumns(
        {"n_tokens": F.size("tokens"), "pieces": encode_tokens("tokens")}
    )


def _segment_with_join(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    columns = [name for name in posts.columns if name != "text"]
    occurrences = posts.select(
        *columns, F.posexplode_outer(tokenize("text")).alias("place", "token")
    )
    tokens = (
        occurrences.where(f"length(token) <= {MAX_TOKEN_LENGTH}")
        .select("token")
        .distinct()
    )
    token_pieces = staged(
        _segment_distinct_tokens(staged(tokens, "tokens"), vocabulary), "token-pieces"
    )
    indexed_ids_expr = f"if(token IS NULL, NULL, struct(place, coalesce(ids, array({UNKNOWN_ID}L)) AS ids))"
    return (
        lookup_join(occurrences, token_pieces, ["token"], "left")
        .groupBy(*columns)
        .agg(
            F.expr("int(count(token)) AS n_tokens"),
            F.expr(
                f"flatten(sort_array(collect_list({indexed_ids_expr})).ids) AS pieces"
            ),
        )
    )


def _segment_distinct_tokens(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find the longest match at each position of a token, then chain the matches; ``ids`` is null if that fails."""
    max_piece_length = vocabulary.agg(F.max(F.length("piece"))).first()[0] or 1
    spans = tokens.selectExpr(
        "token", "explode(sequence(1, length(token))) AS start"
    ).selectExpr(
        "*",
        f"explode(sequence(1, least({max_piece_length}, length(token) - start + 1))) AS width",
    )
    spans = spans.selectExpr(
        "*",
        f"concat(if(start = 1, '', '{CONTINUATION_PREFIX}'), substr(token, start, width)) AS piece",
    )
    longest_matches = lookup_join(spans, vocabulary, ["piece"]).groupBy(
        "token", "start"
    )
    longest_matches = longest_matches.agg(
        F.expr("struct(max(width) AS width, max_by(piece_id, width) AS id) AS step")
    )
    matches_per_token = longest_matches.groupBy("token").agg(
        F.expr("map_from_entries(collect_list(struct(start, step))) AS steps")
    )
    return matches_per_token.selectExpr(
        "token",
        """aggregate(
            sequence(1, length(token)),
            struct(1 AS next, CAST(array() AS ARRAY<BIGINT>) AS ids),
            (walk, at) -> if(at = walk.next,
                struct(at + steps[at].width AS next, array_append(walk.ids, steps[at].id) AS ids), walk),
            walk -> if(walk.next IS NULL, NULL, walk.ids)) AS ids""",
    )
