"""Batch tokenization with a `tokenizers` file, encoding each distinct word only once per batch.

Byte-pair encoding never merges across pre-tokenizer boundaries. For known pre-tokenizers, texts are split at
guaranteed boundaries and the pieces are deduplicated before encoding. The token ids are identical to those from
encoding each full text, which is the fallback for any other tokenizer.
"""

import functools
import itertools
import json
import os
import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.tasks import sizes_to_offsets

# Bytes of text to encode per call. Larger batches deduplicate better; memory usage is about ten times this value.
BATCH_BYTES = 12 << 20

_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Pre-tokenizers that split before whitespace and after a run of letters, and normalizers that preserve those splits.
_KNOWN_PRE_TOKENIZERS = (
    [{**_BYTE_LEVEL_CONFIG, "use_regex": True}],
    [_WORD_SPLIT_CONFIG, {**_BYTE_LEVEL_CONFIG, "use_regex": False}],
)
_KNOWN_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Latin, Greek or Cyrillic letters with an optional leading space. Both known pre-tokenizers treat this as one piece.
_SIMPLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# Exclude "|" because it follows a letter inside special tokens, which must not be split.
_PUNCTUATION = string.punctuation.replace("|", "").encode()
# The byte-level alphabet maps these bytes to code points starting at U+0100. All other bytes map to themselves.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder` (default: `$TOKENIZER_DIR`). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenIds:
    """Concatenated token ids of multiple texts. Text `i` corresponds to `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ended_by(self, end_id: int) -> "TokenIds":
        return TokenIds(
            np.insert(self.ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )

    def to_binary(self) -> pa.Array:
        """Serialize each text's token ids as little-endian unsigned 32-bit integers."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * 4),
            pa.py_buffer(self.ids.astype("<u4", copy=False)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


class BatchTokenizer:
    """Encodes texts without adding special tokens, truncating or padding.

    If `plain_specials` is set, special tokens in the input are encoded as ordinary text instead of as their own ids.
    """

    def __init__(self, path: str, plain_specials: bool = False) -> None:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = plain_specials
        self.vocabulary_size = self._library.get_vocab_size()
        self._can_cut = _splits_on_word_boundaries(json.loads(self._library.to_str()))

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of `texts`, which must not contain nulls."""
        if self._can_cut:
            pieces, piece_offsets = _split_texts(texts)
            dict_encoded = pieces.dictionary_encode()
            ids = self._encode_pieces(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
        else:
            ids = _to_token_id_array(self._encode_whole(texts))
            piece_offsets = slice(None)
        return TokenIds(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[piece_offsets].astype(np.int64),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_simple = pc.match_substring_regex(pieces, _SIMPLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        other_ids = self._encode_whole(pieces.filter(~is_simple))
        word_ids = self._encode_words(pieces.filter(is_simple))
        indices = (
            np.where(
                is_simple,
                np.count_nonzero(~is_simple) + np.cumsum(is_simple),
                np.cumsum(~is_simple),
            )
            - 1
        )
        return _to_token_id_array(itertools.chain(other_ids, word_ids)).take(indices)

    def _encode_whole(self, texts: pa.Array) -> Iterable[list[int]]:
        for batch in _iter_batches(texts):
            for encoding in self._library.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    def _encode_words(self, words: pa.Array) -> Iterable[list[int]]:
        """Encode simple words directly with the model, skipping pre-tokenization, which costs more than the merges."""
        normalizer = self._library.normalizer
        tokenize = self._library.model.tokenize
        strips_leading_space = (
            self._library.pre_tokenizer.pre_tokenize_str(" a")[0][0] == "a"
        )
        alphabet = np.arange(256, dtype="<u2")
        alphabet[_NON_PRINTABLE_BYTES] = 0x100 + np.arange(len(_NON_PRINTABLE_BYTES))
        for batch in _iter_batches(
            pc.ascii_ltrim(words, " ") if strips_leading_space else words
        ):
            joined = (
                normalizer.normalize_str("|".join(batch))
                if normalizer
                else "|".join(batch)
            )
            for word in (
                alphabet[np.frombuffer(joined.encode(), np.uint8)]
                .tobytes()
                .decode("utf-16-le")
                .split("|")
            ):
                yield [token.id for token in tokenize(word)]


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str, plain_specials: bool = False) -> BatchTokenizer:
    """Load the tokenizer at `path`, caching it per process."""
    return BatchTokenizer(path, plain_specials)


def _splits_on_word_boundaries(config: dict) -> bool:
    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def is_never_split(token: dict) -> bool:
        content = token["content"]
        is_context_sensitive = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return (
            content[:2] + content[-2:] == "<||>"
            and content[2:-2].isalnum()
            and not is_context_sensitive
        )

    return (
        get_steps(config["pre_tokenizer"], "pretokenizers") in _KNOWN_PRE_TOKENIZERS
        and all(
            step in _KNOWN_NORMALISERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and all(map(is_never_split, config["added_tokens"]))
    )


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` and return a flat array of pieces, along with each text's offset into that array.

    Splits occur at whitespace following a visible one- or two-byte character, and at punctuation following a letter.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
    offsets = offsets - offsets[0]

    def match_bytes(values: Iterable[int]) -> np.ndarray:
        return np.frombuffer(
            data.translate(np.isin(np.arange(256), list(values)).tobytes()), bool
        )

    follows_visible = match_bytes(range(0x21, 0x7F))[:-1].copy()
    follows_visible[1:] |= match_bytes(range(0xC3, 0xE0))[:-2]
    is_start = np.zeros(len(data) + 1, dtype=bool)
    is_start[1:-1] = follows_visible & match_bytes(b" \t\n\r")[1:]
    is_start[1:-1] |= (
        match_bytes(string.ascii_letters.encode())[:-1] & match_bytes(_PUNCTUATION)[1:]
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    pieces = pa.Array.from_buffers(
        pa.large_string(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )
    return pieces, np.searchsorted(starts, offsets)


def _iter_batches(texts: pa.Array, size: int = 512) -> Iterable[list[str]]:
    return (
        texts[start : start + size].to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(texts), size)
    )


def _to_token_id_array(sequences: Iterable[list[int]]) -> pa.ListArray:
    ids, lengths = [], []
    for sequence in sequences:
        ids += sequence
        lengths.append(len(sequence))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(lengths).astype(np.int32), np.array(ids, dtype=np.uint32)
    )
