"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from tokenizers import Tokenizer

from marginbook.llm.corpus import apply_text_udf, sanitized_text
from marginbook.llm.kernels.bpe import MergeRules, pre_tokenize
from marginbook.llm.kernels.texts import (
    unflatten,
    flatten,
    build_list_array,
    sizes_to_offsets,
    concat_ranges,
    build_struct_array,
)
from marginbook.llm.tokens import (
    is_plain_byte_level,
    find_unsupported_features,
    parse_merges,
)

# Maps valid UTF-8 texts to their concatenated token ids and offsets (each text's start, then the total length).
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_PIECES_TYPE = "array<struct<doc_offset: bigint, n_tokens: bigint, doc_tokens: bigint, ids: binary>>"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    longest: int,
    id_bytes: int = 2,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split into consecutive pieces of at most ``longest`` tokens.

    Returns one row per piece, holding ``n_tokens`` of the ``doc_tokens`` tokens in ``doc_id``, starting at
    ``doc_offset``. ``ids`` packs them as little-endian integers of ``id_bytes`` bytes each, or four bytes if the
    vocabulary does not fit.

    Null or empty text produces only the end token. Every row is encoded, even if its id is null or duplicated. Other
    columns are ignored, and empty input produces empty output. A very long text uses tens of times its size in memory.
    """
    if longest < 1:
        raise ValueError("a piece must hold at least one token")
    id_type = f"<u{id_bytes if max(end_id, *tokenizer.get_vocab().values()) < 256**id_bytes else 4}"
    split_pieces = partial(
        _split_into_pieces, build_encoder(tokenizer), end_id, longest, id_type
    )
    pieces = apply_text_udf(split_pieces, _PIECES_TYPE, sanitized_text().cast("binary"))
    tokenized = documents.select(col("doc_id").cast("bigint"), pieces.alias("pieces"))
    return tokenized.select("doc_id", inline("pieces"))


def concat_token_ids(pieces: pa.Table) -> np.ndarray:
    """Concatenate the token ids from rows produced by :func:`tokenize_into_pieces`."""
    data = flatten(pieces["ids"].combine_chunks())[0]
    return np.frombuffer(data, f"<u{len(data) // pieces['n_tokens'].to_numpy().sum()}")


def build_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that returns the tokenizer's ids without adding special tokens.

    Plain byte-level BPE uses a vectorized implementation that is five times faster.
    """
    if tokenizer.truncation or tokenizer.padding:
        raise ValueError("the tokenizer must neither truncate nor pad")
    config = json.loads(tokenizer.to_str())
    if (
        find_unsupported_features(config)
        or not is_plain_byte_level(config)
        or tokenizer.encode_special_tokens
    ):
        return partial(_encode_individually, tokenizer, tokenizer.encode_special_tokens)
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    return _ArrayEncoder(parse_merges(config["model"]), special_tokens)


@dataclass(frozen=True)
class _ArrayEncoder:
    """Vectorized BPE encoder that encodes each distinct pre-token in a chunk once.

    Each ``special`` string is encoded as a single token wherever it occurs.
    """

    merges: MergeRules
    special: dict[bytes, int]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.special:
            return self._ordinary(texts)
        special_pattern = re.compile(
            b"(%b)"
            % b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        )
        split_texts = [special_pattern.split(text) for text in texts.to_pylist()]
        ids, offsets = self._ordinary(
            pa.array(
                [part for parts in split_texts for part in parts[::2]],
                pa.large_binary(),
            )
        )
        first_segments = sizes_to_offsets(
            [len(parts) // 2 + 1 for parts in split_texts]
        )
        special_ids = [
            self.special[part] for parts in split_texts for part in parts[1::2]
        ]
        return np.insert(ids, np.delete(offsets, first_segments), special_ids), offsets[
            first_segments
        ] + first_segments - np.arange(len(first_segments))

    def _ordinary(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens, offsets = pre_tokenize(texts)
        dict_encoded = pre_tokens.dictionary_encode()
        (ids, starts), dict_indices = (
            self.merges.encode(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )
        counts = np.diff(starts)[dict_indices]
        return (
            ids[concat_ranges(starts[dict_indices], counts)],
            sizes_to_offsets(counts)[offsets],
        )


def _encode_individually(
    tokenizer: Tokenizer, special_as_text: bool, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    # Restore this flag, which is lost when the tokenizer is serialized for a task.
    tokenizer.encode_special_tokens = special_as_text
    ids = [
        np.array(tokenizer.encode(text.decode(), add_special_tokens=False).ids, int)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))


def _split_into_pieces(
    encode: Encoder, end_id: int, longest: int, id_type: str, texts: pa.Array
) -> pa.Array:
    ids, offsets = encode(texts)
    terminated_ids = np.insert(ids, offsets[1:], end_id).astype(id_type)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // longest)
    doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * longest
    piece_lengths = np.minimum(doc_lengths[doc_indices] - starts, longest)
    packed_ids = unflatten(
        terminated_ids.tobytes(),
        sizes_to_offsets(piece_lengths) * terminated_ids.itemsize,
    ).cast(pa.binary())
    return build_list_array(
        doc_indices,
        build_struct_array(
            doc_offset=starts,
            n_tokens=piece_lengths,
            doc_tokens=doc_lengths[doc_indices],
            ids=packed_ids,
        ),
        len(texts),
    )
