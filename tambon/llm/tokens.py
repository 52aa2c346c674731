"""Token ids of whole texts by public tokenizer files."""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

#: One-byte white space.
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Longer white space in UTF-8, as one number each.
WIDE_BLANK = np.array([int.from_bytes(chr(c).encode(), "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
#: How the byte-level rank files expect text to be split.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: How tokenizer files with marked word ends split text, after putting it in lower case.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

_BLANK, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
#: The kind of each byte; _OTHER is what is not printable ASCII.
KINDS = bytes(_BLANK if BLANK[b] else _OTHER if not 32 < b < 127 else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _SIGN for b in range(256))
#: Whether a piece ends between two kinds, at 5 times the first plus the second.
SPLIT = bytes(_BLANK in (a, b) or (_OTHER not in (a, b) and (a != b or a == _DIGIT)) for a in range(5) for b in range(5)).ljust(256, b"\0")


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where one-byte white space follows other text in UTF-8 bytes. No token of the
    supported tokenizers spans such a place, so the pieces can be encoded one by one."""
    blank = BLANK[data]
    at = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    before = at[wide]
    two = data[before - 2].astype(np.int64) << 8 | data[before - 1]
    three = data[np.maximum(before - 3, 0)].astype(np.int64) << 16 | two
    return np.delete(at, wide[np.isin(two, WIDE_BLANK) | np.isin(three, WIDE_BLANK)])


def byte_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of the UTF-8 texts between `bounds` for byte-level tokenizers: the bytes,
    where pieces begin and end in them, and the number of pieces before each bound."""
    cuts = np.union1d(piece_starts(data), bounds)
    return data, cuts, np.searchsorted(cuts, bounds)


def word_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `byte_pieces`, for tokenizers that split text by WORD_PATTERN: words, digits
    and signs in lower case, without white space. Characters beyond printable ASCII
    stay with their neighbours, since only the tokenizer knows what they are."""
    text = data.tobytes()
    kinds = np.frombuffer(text.translate(KINDS), np.uint8)
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = np.frombuffer((kinds[:-1] * np.uint8(5) + kinds[1:]).tobytes().translate(SPLIT), bool)
    # a quote that does not follow a sign may take letters with it, as in "it's"
    quotes = np.flatnonzero(data == ord("'"))
    texts = np.zeros(len(data) + 1, bool)
    texts[bounds] = True
    begins[quotes[(kinds[quotes - 1] != _SIGN) | texts[quotes]] + 1] = False
    begins |= texts
    # a capital before an accent may be composed with it, which small letters differ in
    accented = np.flatnonzero(data[1:] >= 0x80)
    lower = np.frombuffer(bytearray(text.lower()), np.uint8)
    lower[accented] = data[accented]

    solid = kinds != _BLANK
    begins = begins[:-1] & solid
    cuts = np.flatnonzero(np.append(begins[solid], True))
    return lower[solid], cuts, np.searchsorted(np.flatnonzero(begins), bounds)


class CachedEncoder:
    """Encodes texts piece by piece and remembers the ids of up to about `most`
    pieces, since words repeat. Ids are little-endian unsigned 32-bit integers;
    strings of special tokens are ordinary text; a null text is empty."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], pieces: Callable = byte_pieces, most: int = 400_000):
        self.encode_pieces = encode_pieces
        self.pieces = pieces
        self.most = most
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        column = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        column = pa.concat_arrays([column.fill_null("")])
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        first, last = int(bounds[0]), int(bounds[-1])
        if first == last:
            return [b""] * len(column)
        data, cuts, firsts = self.pieces(np.frombuffer(column.buffers()[2], np.uint8)[first:last], bounds - first)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()

        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.most:
            self.known.clear()
        made = list(map(self.known.get, words))
        fresh = [k for k, ids in enumerate(made) if ids is None]
        for k, ids in zip(fresh, self.encode_pieces([words[k] for k in fresh]), strict=True):
            made[k] = self.known[words[k]] = ids

        # the ids of every piece, copied from those of its word
        sizes = np.fromiter(map(len, made), np.int64, len(made)) // 4
        codes = pieces.indices.to_numpy()
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(sizes) - sizes)[codes] - ends[:-1]
        ids = np.frombuffer(b"".join(made), "<u4")[np.repeat(shift, counts) + np.arange(ends[-1])].tobytes()
        return [ids[a:b] for a, b in pairwise((4 * ends[firsts]).tolist())]


class WordEncoder:
    """Ids of the pieces of a tokenizer that splits text by WORD_PATTERN and marks the
    last token of a word. Words are encoded many at a time and told apart by that mark."""

    def __init__(self, tokenizer: Tokenizer, at_once: int = 256):
        self.tokenizer, self.at_once = tokenizer, at_once
        # small ASCII letters need only white space split: the rest of the tokenizer leaves them as they are
        self.plain = Tokenizer(tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        self.is_last = np.zeros(tokenizer.get_vocab_size(), bool)
        self.is_last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True

    def __call__(self, pieces: list[str]) -> list[bytes]:
        plain, words, single, made = [], [], [], {}
        for piece in pieces:
            (single if not piece.isalpha() else plain if piece.isascii() and piece.islower() else words).append(piece)
        for tokenizer, kind in ((self.plain, plain), (self.tokenizer, words)):
            groups = [kind[k : k + self.at_once] for k in range(0, len(kind), self.at_once)]
            for group, found in zip(groups, tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
                ids = np.array(found.ids, "<u4")
                ends = 4 * (np.flatnonzero(self.is_last[ids]) + 1)
                if len(ends) == len(group):
                    data = ids.tobytes()
                    made.update(zip(group, (data[a:b] for a, b in pairwise([0, *ends.tolist()])), strict=True))
                else:  # the tokenizer splits one of these words
                    single += group
        made.update(zip(single, encode_each(self.tokenizer, single), strict=True))
        return [made[p] for p in pieces]


def encode_each(tokenizer: Tokenizer, pieces: list[str]) -> list[bytes]:
    return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


def splits_words(tokenizer: Tokenizer) -> bool:
    """Whether `word_pieces` holds for a tokenizer."""
    parts = json.loads(tokenizer.to_str())
    normalizers = (parts["normalizer"] or {}).get("normalizers", [])
    splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    return (
        [n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"]
        and (normalizers[1]["pattern"], normalizers[1]["content"]) == ({"Regex": r"\s+"}, " ")
        and [s.get("type") for s in splits] == ["Split", "ByteLevel"]
        and (splits[0]["pattern"], splits[0]["behavior"], splits[0]["invert"]) == ({"Regex": WORD_PATTERN}, "Removed", True)
        and not (splits[1]["add_prefix_space"] or splits[1]["use_regex"])
        and bool(tokenizer.model.end_of_word_suffix)
    )


@lru_cache(maxsize=2)
def encoder(path: str) -> CachedEncoder:
    """The encoder of a tokenizer file, loaded once per Python process: a
    `.tiktoken` rank file, or a `.json` file of the tokenizers library."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        ordinary = tiktoken.Encoding("ranks", pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return CachedEncoder(lambda pieces: [array("I", ordinary(p)).tobytes() for p in pieces])
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True
    if splits_words(loaded):
        return CachedEncoder(WordEncoder(loaded), word_pieces)
    return CachedEncoder(lambda pieces: encode_each(loaded, pieces))
