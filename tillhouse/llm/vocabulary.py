"""Load published byte-level BPE vocabularies from ``.tiktoken`` rank files."""

import base64
import os
from collections.abc import Sequence
from pathlib import Path

import tiktoken

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern these vocabularies use to split text before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Pieces = Sequence[bytes]


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read a rank file and return its pieces, indexed by token id.

    ``path`` defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``. Only the driver needs the file,
    because the pieces are serialized with the tasks.
    """
    rank_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
    pieces_by_id = {int(rank): base64.b64decode(piece) for piece, rank in entries}
    return [pieces_by_id[token_id] for token_id in range(len(pieces_by_id))]


def build_encoder(
    pieces: Pieces, special_tokens: Sequence[str] = ()
) -> tiktoken.Encoding:
    """Build a tokenizer from ``pieces``, assigning the next free ids to ``special_tokens``."""
    return tiktoken.Encoding(
        "corpus",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks={piece: rank for rank, piece in enumerate(pieces)},
        special_tokens={
            token: i for i, token in enumerate(special_tokens, len(pieces))
        },
    )
