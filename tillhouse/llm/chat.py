"""Convert conversations to training examples with rendered text, tokens and a loss mask.

Tokenizing each turn separately can produce different tokens than the model sees at inference time,
so each conversation is rendered in full and encoded once. Binary search then maps each turn's byte
span to token offsets.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import bounds, ranges, find_runs
from tillhouse.llm.chat_template import ChatTemplate
from tillhouse.llm.vocabulary import Pieces, build_encoder
from tillhouse.operators.skew import join_lookup
from tillhouse.scratch import materialize
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

TURNS_PER_PART = 1024
BYTES_PER_PART = 8 << 20

_BATCH_BYTES = 4 << 20

_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.struct({"block": pa.int64(), "number": pa.int32()}),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "tokens": pa.list_(pa.int32()),
        "token_ends": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_PARSED_EXAMPLE_SCHEMA = pa.schema(
    [
        *list(_EXAMPLE_SCHEMA)[:3],
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        ("turns", pa.binary()),
        ("loss", pa.binary()),
    ]
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)

Batches = Iterator[pa.RecordBatch]


def format_conversations(
    turns: DataFrame,
    pieces: Pieces,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    train_on_closing: bool = False,
    turns_per_part: int = TURNS_PER_PART,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Build one example per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has the rendered ``text``, its ``tokens``, their ``token_ends`` as byte offsets,
    and a ``loss_mask`` selecting the text of ``trained_roles``. With ``train_on_closing``, the mask
    also includes their closing markers. Special tokens get the ids that follow ``pieces``.

    To avoid having to fit a conversation in one task, a new example starts at each multiple of
    ``turns_per_part`` and after ``bytes_per_part``. Split examples have ``is_whole`` set to false.
    Concatenating them in ``part`` order exactly reproduces the full text and tokens.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls first), then by
    role and text. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation.
    """
    normalized = turns.select(
        # Wrap the id in a struct to make the join null-safe.
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key"),
        F.expr(f"greatest(turn, 0) DIV {turns_per_part} AS block"),
        "turn",
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    block_ranges = normalized.groupBy("key").agg(
        F.min("block").alias("first_block"), F.max("block").alias("last")
    )
    long_convs = materialize(
        block_ranges.where("first_block < last").drop("last"), "long-conversations"
    )
    build_examples = partial(
        _build_masked_examples, pieces, template, set(trained_roles), train_on_closing
    )
    return (
        join_lookup(normalized, long_convs, "key", "turn")
        .select("key.conv_id", "block", "first_block", "turn", "role", "text")
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
        .mapInArrow(
            lambda batches: _to_record_batches(
                build_examples(_parts(batches, bytes_per_part)), _EXAMPLE_SCHEMA
            ),
            from_arrow_schema(_EXAMPLE_SCHEMA),
        )
    )


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests from ``examples`` alone, for auditing against the source.

    ``turns_sha256`` hashes each parsed turn as role, newline, text, newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text selected by the loss mask. Unsplit conversations are
    hashed before the shuffle; split ones are hashed incrementally in part order.
    """
    return (
        examples.drop("tokens")
        .mapInArrow(
            lambda batches: _to_record_batches(
                _parse_examples(template, batches), _PARSED_EXAMPLE_SCHEMA
            ),
            from_arrow_schema(_PARSED_EXAMPLE_SCHEMA),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            lambda batches: _to_record_batches(
                _aggregate_digests(batches), _DIGEST_SCHEMA
            ),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) for value in row.values() if isinstance(value, str | bytes)
        )
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _parts(
    batches: Batches, bytes_per_part: int
) -> Iterator[tuple[dict, bool, list[dict]]]:
    """Split conversations into parts, yielding ``(metadata, is_first_part, turns)`` for each."""
    for (conv_id, block), turns in groupby(
        _rows(batches), itemgetter("conv_id", "block")
    ):
        buffer, size, part_no = [], 0, 0
        for turn in chain(turns, [None]):
            if turn is None or size >= bytes_per_part:
                first_block = buffer[0]["first_block"]
                metadata = {
                    "conv_id": conv_id,
                    "part": (block, part_no),
                    "is_whole": first_block is None and part_no == 0 and turn is None,
                }
                yield metadata, part_no == 0 and first_block in (None, block), buffer
                buffer, size, part_no = [], 0, part_no + 1
            if turn is not None:
                buffer.append(turn)
                size += len(turn["text"].encode()) + len(turn["role"]) + 1


def _build_masked_examples(
    pieces: Pieces,
    template: ChatTemplate,
    trained_roles: set[str],
    train_on_closing: bool,
    parts: Iterable[tuple[dict, bool, list[dict]]],
) -> Iterator[dict]:
    encoder = build_encoder(pieces, template.controls)
    token_lengths = np.array(
        [*map(len, pieces), *(len(c.encode()) for c in template.controls)]
    )
    for metadata, is_first_part, turns in parts:
        segments = [template.begin if is_first_part else ""]
        segments += chain.from_iterable(
            template.render_turn(t["role"], t["text"]) for t in turns
        )
        text = "".join(segments)
        tokens = encoder.encode_to_numpy(text, allowed_special="all").view(np.int32)
        token_offsets = bounds(token_lengths[tokens])

        segment_offsets = bounds([len(segment.encode()) for segment in segments])
        text_idx = 2 + 3 * np.flatnonzero(
            [turn["role"] in trained_roles for turn in turns]
        )
        span_starts = (
            np.searchsorted(token_offsets, segment_offsets[text_idx], "right") - 1
        )
        span_ends = np.searchsorted(
            token_offsets, segment_offsets[text_idx + 1 + train_on_closing]
        )
        mask = np.zeros(len(tokens), bool)
        mask[ranges(span_starts, span_ends - span_starts)] = True
        ends = token_offsets[1:].astype(np.int32)
        yield metadata | {
            "text": text,
            "tokens": tokens,
            "token_ends": ends,
            "loss_mask": mask,
        }


def _parse_examples(template: ChatTemplate, batches: Batches) -> Iterator[dict]:
    """Yield each example's counts, parsed turns and the text selected by its loss mask.

    For unsplit conversations, the turns and text are replaced by their hashes.
    """
    for batch in batches:
        examples = batch.drop_columns(["token_ends", "loss_mask"]).to_pylist()
        for example, ends, mask in zip(
            examples, batch["token_ends"], batch["loss_mask"]
        ):
            text, mask = example.pop("text"), mask.values.to_numpy(zero_copy_only=False)
            text_bytes, offsets = text.encode(), np.append(0, ends.values.to_numpy())
            loss_text = "".join(
                template.unescape(
                    text_bytes[offsets[start] : offsets[start + length]].decode()
                )
                for start, length in zip(*find_runs(mask))
                if mask[start]
            )
            turns = [f"{role}\n{content}\n" for role, content in template.parse(text)]
            payloads = {"turns": "".join(turns).encode(), "loss": loss_text.encode()}
            if example["is_whole"]:
                payloads = {
                    name: hashlib.sha256(data).digest()
                    for name, data in payloads.items()
                }
            yield example | payloads | dict(
                zip(_COUNT_COLUMNS, (len(turns), len(loss_text), len(text)))
            )


def _aggregate_digests(batches: Batches) -> Iterator[dict]:
    for conv_id, parts in groupby(_rows(batches), itemgetter("conv_id")):
        result = {"conv_id": conv_id} | dict.fromkeys(_COUNT_COLUMNS, 0)
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            result |= {name: result[name] + part[name] for name in _COUNT_COLUMNS}
            for name, hasher in hashers.items():
                hasher.update(part[name])
                digest = part[name] if part["is_whole"] else hasher.digest()
                result[f"{name}_sha256"] = digest.hex()
        yield result
