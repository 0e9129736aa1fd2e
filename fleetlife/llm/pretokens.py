"""Shared helpers for the token operators: loading a byte-level BPE definition and pre-tokenizing text.

BPE merges never cross the boundary of a pre-token, roughly a word with its leading space. Each batch is split
with vectorized operations, and only distinct pre-tokens missing from the worker's cache are encoded individually.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetlife.errors import InputError, ModelError
from fleetlife.llm.text import TextBatch, to_buffer_and_offsets

# Contraction suffixes that the byte-level pattern keeps with their apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)

# Per-worker cache limits on entry count and pre-token size. A full cache uses about 100 MB.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_PRETOKEN_BYTES = 64


def default_tokenizer_path() -> str:
    """Return the path to the 50,000-token byte-level vocabulary in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer_definition(path: str) -> str:
    """Read a `tokenizers` JSON file on the driver, rejecting anything other than plain byte-level BPE."""
    if not Path(path).is_file():
        raise InputError(f"tokenizer not found: {path}")
    definition = Path(path).read_text(encoding="utf-8")
    parsed = json.loads(definition)
    model = parsed["model"]
    pretokenizer = parsed["pre_tokenizer"] or {}
    unsupported_options = [
        parsed["normalizer"],
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in parsed["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ModelError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def byte_alphabet() -> str:
    """Return the byte-to-Unicode mapping: visible characters map to themselves, the rest to U+0100 onwards."""
    replacement_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if byte != 32 and chr(byte).isprintable()
            else next(replacement_code_points)
        )
        for byte in range(256)
    )


class PreTokens(NamedTuple):
    """A batch's dictionary-encoded pre-tokens: text `i` is `distinct[sequence[bounds[i] : bounds[i + 1]]]`."""

    distinct: pa.LargeBinaryArray
    sequence: np.ndarray
    bounds: np.ndarray


class PreTokenizer:
    """Splits texts as the `tokenizers` library does: around special tokens, then by the byte-level pattern."""

    def __init__(self, special_tokens: Sequence[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            "|".join(re.escape(token.decode()) for token in longest_first) or r"\A(?!)"
        )
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def split(self, texts: pa.Array) -> PreTokens:
        """Split non-null texts into pre-tokens."""
        batch = TextBatch(texts)
        special_spans = self._special_spans(batch)
        segment_bounds = np.unique(np.concatenate([batch.bounds, *special_spans]))
        classes = self._classify(batch.code_points)

        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        # Split off the last whitespace character before non-whitespace; if it is a space, it joins the next pre-token.
        ends_whitespace = np.zeros_like(is_boundary)
        ends_whitespace[1:-1] = is_boundary[1:-1] & (classes[:-1] == _SPACE)
        ends_whitespace[segment_bounds] = False
        after_whitespace = np.flatnonzero(ends_whitespace)
        is_boundary[after_whitespace - 1] = True
        is_boundary[after_whitespace] = batch.code_points[after_whitespace - 1] != ord(
            " "
        )
        is_boundary[segment_bounds] = True

        apostrophes = np.flatnonzero(is_boundary[:-1] & (batch.code_points == ord("'")))
        segment_ends = segment_bounds[
            np.searchsorted(segment_bounds, apostrophes, side="right")
        ]
        contractions = (
            _CONTRACTION.match(batch.joined, *span)
            for span in zip(apostrophes, segment_ends)
        )
        for start, end in [
            *(match.span() for match in contractions if match),
            *special_spans,
        ]:
            is_boundary[start + 1 : end] = False
            is_boundary[end] = True

        split_offsets = np.flatnonzero(is_boundary)
        pretokens = batch.pieces(split_offsets).dictionary_encode()
        return PreTokens(
            pretokens.dictionary,
            pretokens.indices.to_numpy(),
            np.searchsorted(split_offsets, batch.bounds),
        )

    def _special_spans(self, batch: TextBatch) -> list[tuple[int, int]]:
        text_spans = zip(batch.bounds, batch.bounds[1:])
        return [
            match.span()
            for text_span in text_spans
            for match in self._special.finditer(batch.joined, *text_span)
        ]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return each character's class. Unseen characters are classified by `tokenizers` to match its Unicode version."""
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == _UNSEEN]):
            examples = zip((_LETTER, _NUMBER, _OTHER), "a1!")
            self._classes[code_point] = next(
                (
                    char_class
                    for char_class, example in examples
                    if len(split(example + chr(code_point))) == 1
                ),
                _SPACE,
            )
        return self._classes.take(code_points)


class PreTokenCache(dict):
    """Memoizes a function of pre-tokens. Evicts the newest half when full, since frequent pre-tokens appear early."""

    def __init__(
        self, compute: Callable[[bytes], Any], capacity: int = _MAX_CACHE_ENTRIES
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, pretoken: bytes) -> Any:
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 2):
                self.popitem()
        value = self._compute(pretoken)
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_BYTES:
            self[pretoken] = value
        return value

    def of(self, pretokens: pa.Array) -> list:
        """Return the value for each pre-token, computing it on a cache miss."""
        return list(map(self.__getitem__, pretokens.to_numpy(zero_copy_only=False)))


class LibraryModel:
    """Encodes single pre-tokens with the `tokenizers` library."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self.special_ids = {
            token.content.encode(): i
            for i, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._tokenize = tokenizer.model.tokenize
        self._alphabet = byte_alphabet()

    def encode(self, pretoken: bytes) -> list[int]:
        """Return the token ids for one pre-token."""
        if pretoken in self.special_ids:
            return [self.special_ids[pretoken]]
        return [
            token.id
            for token in self._tokenize(
                pretoken.decode("latin-1").translate(self._alphabet)
            )
        ]


class TextEncoder:
    """Encodes batches of texts using a function that encodes a single pre-token."""

    def __init__(
        self, encode: Callable[[bytes], list[int]], special_tokens: Sequence[bytes]
    ) -> None:
        self._pretokenizer = PreTokenizer(special_tokens)
        self._packed_ids = PreTokenCache(
            lambda pretoken: array("i", encode(pretoken)).tobytes()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        distinct, indices, bounds = self._pretokenizer.split(texts)
        data, offsets = to_buffer_and_offsets(
            pa.array(self._packed_ids.of(distinct), pa.large_binary()).take(indices)
        )
        return np.frombuffer(data, np.int32), offsets[bounds] // 4
