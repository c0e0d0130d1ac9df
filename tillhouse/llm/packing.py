"""Bin packing of documents into training sequences of several allowed lengths.

Only documents that exceed the maximum sequence length are split (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Chunks are hash-partitioned into pools of a fixed target size,
and each pool is packed with best-fit decreasing, considering bins of all lengths for every chunk.
Planning shuffles only lengths; the tokens are moved once, in ``fill_sequences``.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import document_key, text_or_empty
from tillhouse.llm.vocabulary import Pieces, build_encoder
from tillhouse.scratch import materialize
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
POOL_CHUNKS = 4096

_PLACEMENT_COLUMNS = ("sequence_id", "sequence_length", "offset")
_SEQUENCES_PER_POOL = 1 << 32

SequenceCosts = Mapping[int, float]


def estimate_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 256,
    attention_parity: int = 24_576,
) -> dict[int, float]:
    """Estimate the training cost of one sequence of each length, in tokens of feed-forward work.

    Each sequence has a fixed ``overhead``, and attention doubles the cost per token at a length of
    ``attention_parity``, which is about six times the model's hidden size.
    """
    return {
        length: overhead + length * (1 + length / attention_parity)
        for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    pieces: Pieces,
    costs: SequenceCosts | None = None,
    pool_chunks: int = POOL_CHUNKS,
) -> DataFrame:
    """Build a packing plan with one row per chunk of ``n_tokens`` tokens from ``first_token``.

    ``doc_id`` and ``text_hash`` identify the document; ``sequence_id``, ``sequence_length`` and
    ``offset`` give the chunk's placement. ``costs`` maps each allowed length to its cost and
    defaults to ``estimate_training_costs()``.

    Every document ends in an end-of-text token, so a null or empty text takes one token. Duplicate
    rows and rows with a null id are packed like any other. The plan does not depend on how the
    input is partitioned.
    """
    costs = estimate_training_costs() if costs is None else dict(costs)
    if min(costs, default=0) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    token_counts_df = docs.select(
        document_key().alias("key"), _token_count_column(pieces).alias("length")
    )
    max_length = F.lit(max(costs)).cast("long")
    chunks_df = (
        materialize(token_counts_df, "token-counts")
        .withColumn(
            "first_token",
            F.explode(F.sequence(F.lit(0), F.col("length") - 1, max_length)),
        )
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("first_token"), max_length)
        )
        .select("key.doc_id", "key.text_hash", "first_token", "n_tokens")
    )
    num_pools = max(1, -(-chunks_df.count() // pool_chunks))
    # Salt duplicate rows with a copy number so that they also spread across pools.
    salted_df = (
        chunks_df.groupBy(chunks_df.columns)
        .count()
        .select(
            *chunks_df.columns, F.explode(F.sequence(F.lit(1), "count")).alias("copy")
        )
    )
    schema = ", ".join(
        f"{name} long" for name in (*chunks_df.columns, *_PLACEMENT_COLUMNS)
    )
    return (
        salted_df.select(
            *chunks_df.columns, F.pmod(F.xxhash64("*"), num_pools).alias("pool")
        )
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(costs, pool), schema)
    )


def fill_sequences(docs: DataFrame, plan: DataFrame, pieces: Pieces) -> DataFrame:
    """Build the sequences in a ``pack_documents`` plan, with their ``tokens`` and ``chunks``.

    The end-of-text token has id ``len(pieces)`` and is also used for padding.
    """
    tokenized_df = (
        docs.select(document_key().alias("key"), "text")
        .dropDuplicates(["key"])
        .select(
            F.col("key").dropFields("lacks_id").alias("key"),
            _tokens_column(pieces).alias("tokens"),
        )
    )
    sequences_df = (
        plan.withColumn("key", F.struct("doc_id", "text_hash"))
        .join(tokenized_df, "key")
        .withColumn("tokens", F.expr("slice(tokens, first_token + 1, n_tokens)"))
        .groupBy("sequence_id", "sequence_length")
        .agg(
            F.expr(
                "array_sort(collect_list((offset, n_tokens, doc_id, tokens))) AS chunks"
            )
        )
    )
    tokens = F.flatten("chunks.tokens")
    pad_length = (F.col("sequence_length") - F.size(tokens)).cast("int")
    return sequences_df.withColumns(
        {
            "tokens": F.concat(tokens, F.array_repeat(F.lit(len(pieces)), pad_length)),
            "chunks": F.transform("chunks", lambda chunk: chunk.dropFields("tokens")),
        }
    )


def pack_best_fit(
    sizes: Sequence[int], costs: SequenceCosts
) -> tuple[list[int], list[int], list[int]]:
    """Pack items by best-fit decreasing; return their bin ids, their offsets and the bin lengths.

    ``sizes`` must be in descending order. Each item goes into the bin where it leaves the least
    free space. If none fits, a new bin is opened with the lowest cost per token, counting only the
    tokens that remain to be packed. Finally, each bin shrinks to the cheapest length that holds
    its contents.
    """
    lengths = sorted(costs)

    def get_feasible_lengths(size: int) -> list[int]:
        return lengths[bisect_left(lengths, size) :]

    remaining_tokens = sum(sizes)
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, bin_loads = [], [], []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            _, free_space = min(
                (costs[n] / min(n, remaining_tokens), n)
                for n in get_feasible_lengths(size)
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        [min(get_feasible_lengths(load), key=costs.get) for load in bin_loads],
    )


def _pack_pool(costs: SequenceCosts, chunks: pa.Table) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "text_hash", "first_token")
    ]
    chunks = chunks.sort_by([("n_tokens", "descending"), *tie_breakers])
    bin_ids, offsets, lengths = map(
        np.array, pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    )
    placements = (
        chunks["pool"][0].as_py() * _SEQUENCES_PER_POOL + bin_ids,
        lengths[bin_ids],
        offsets,
    )
    chunks = chunks.drop_columns("pool")
    return pa.table(
        [*chunks.columns, *placements], [*chunks.column_names, *_PLACEMENT_COLUMNS]
    )


def _tokenize_batches(
    pieces: Pieces, batches: Iterator[pa.Array]
) -> Iterator[Iterator[np.ndarray]]:
    encode = partial(build_encoder(pieces).encode_to_numpy, disallowed_special=())
    end_of_text = np.uint32(len(pieces))
    for texts in batches:
        yield (
            np.append(encode(text.as_py()), end_of_text).view(np.int32)
            for text in texts
        )


def _token_count_column(pieces: Pieces) -> Column:
    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_arrays in _tokenize_batches(pieces, batches):
            yield pa.array(map(len, token_arrays), pa.int64())

    return count_tokens(F.make_valid_utf8(text_or_empty()))


def _tokens_column(pieces: Pieces) -> Column:
    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_arrays in _tokenize_batches(pieces, batches):
            yield pa.array(token_arrays, pa.list_(pa.int32()))

    return tokenize(F.make_valid_utf8(text_or_empty()))
