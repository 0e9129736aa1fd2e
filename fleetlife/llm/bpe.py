"""Byte-pair encoding (BPE) and decoding. The encoder uses dynamic programming over prefixes.

Every prefix of a valid BPE encoding is also valid, and a token sequence is valid if and only if every
adjacent pair is. Each input prefix therefore has a unique last token: of the tokens ending there, the one
compatible with the last token of the preceding prefix. This runs in linear time, without a merge queue.
"""

import json
import sys

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetlife.errors import ModelError
from fleetlife.llm.pretokens import (
    TextEncoder,
    byte_alphabet,
    read_tokenizer_definition,
)
from fleetlife.llm.runtime import WorkerSingleton
from fleetlife.llm.text import (
    from_buffer_and_offsets,
    to_buffer_and_offsets,
    sanitize_text,
)

_NO_MERGE_RANK = sys.maxsize


class BytePairCodec:
    """Encodes and decodes columns, matching the `tokenizers` library for the same tokenizer file.

    Null text encodes to an empty list. No special tokens are added, but any that appear in the text map to
    their ids. Decoding keeps special tokens, skips null and unknown ids, and replaces invalid UTF-8 with
    U+FFFD; a null list decodes to an empty string. Rows are independent, so duplicate rows, extra columns
    and empty tables need no special handling. No shuffle is required, and texts are never truncated.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        self._codec = WorkerSingleton(
            spark, _BatchCodec, read_tokenizer_definition(tokenizer_path)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids."""

        @F.arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return self._codec.get().encode(texts)

        return bpe_encode(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text."""

        @F.arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return self._codec.get().decode(id_lists)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF call, returning a struct of `ids` and `decoded`."""

        @F.arrow_udf("ids array<int>, decoded string")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            codec = self._codec.get()
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return bpe_round_trip(sanitize_text(text))


class PrefixEncoder:
    """Encodes a single pre-token by computing the last token of each of its prefixes."""

    def __init__(
        self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]]
    ) -> None:
        self._merge_rank = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        # Token id -> (merge rank, left id, right id). Single bytes need no merge, so they get rank -1.
        self._origin = {
            token_id: (-1, token_id, token_id)
            for token, token_id in ids.items()
            if len(token) == 1
        }
        reachable = set(self._origin)
        for rank, (left_bytes, right_bytes) in enumerate(merges):
            left, right, merged = (
                ids[left_bytes],
                ids[right_bytes],
                ids[left_bytes + right_bytes],
            )
            if (
                merged in self._origin
                or left not in self._origin
                or right not in self._origin
            ):
                raise ModelError(
                    "every token must come from one merge of earlier tokens"
                )
            self._origin[merged] = (rank, left, right)
            if (
                left in reachable
                and right in reachable
                and self._compatible(left, right, rank)
            ):
                reachable.add(merged)

        # The Aho-Corasick suffix links yield the tokens that end at each position, longest first.
        self._automaton = ahocorasick.Automaton()
        for token, token_id in ids.items():
            if token_id in reachable:
                self._automaton.add_word(
                    token.decode("latin-1"), (token_id, len(token))
                )
        self._automaton.make_automaton()

    def encode(self, pretoken: bytes) -> list[int]:
        """Return the token ids that applying the merges in rank order would produce."""
        last_token: list[int] = []
        back_pointer: list[int] = []
        for end, (token, length) in self._automaton.iter(pretoken.decode("latin-1")):
            if end == len(last_token) and (
                length > end or self._compatible(last_token[end - length], token)
            ):
                last_token.append(token)
                back_pointer.append(end - length)
        ids = []
        end = len(pretoken) - 1
        while end >= 0:
            ids.append(last_token[end])
            end = back_pointer[end]
        return ids[::-1]

    def _compatible(
        self, left: int, right: int, rank_limit: int = _NO_MERGE_RANK
    ) -> bool:
        """Return True if no merge with a rank below `rank_limit` would cross the boundary between two tokens.

        The tokens' merges are undone in reverse order. For equal ranks, the left merge was applied first.
        """
        origin = self._origin
        get_rank = self._merge_rank.get
        while get_rank((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_suffix = origin[left]
            right_rank, right_prefix, _ = origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class _BatchCodec:
    """Per-worker codec holding a caching encoder and an id-to-bytes lookup table."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        ids = {
            to_bytes(token): i
            for token, i in config["model"]["vocab"].items()
            if token.encode() not in special_ids
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        prefix_encoder = PrefixEncoder(
            ids, [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs]
        )

        def encode_pretoken(pretoken: bytes) -> list[int]:
            return (
                [special_ids[pretoken]]
                if pretoken in special_ids
                else prefix_encoder.encode(pretoken)
            )

        self._encoder = TextEncoder(encode_pretoken, list(special_ids))
        id_to_token = {
            token_id: token for token, token_id in (ids | special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, row_offsets = self._encoder.encode(texts)
        return pa.ListArray.from_arrays(row_offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self._tokens))
        data, token_offsets = to_buffer_and_offsets(
            self._tokens.take(pa.array(ids, mask=is_unknown))
        )
        row_offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0))
        )
        texts = from_buffer_and_offsets(data, token_offsets[row_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
