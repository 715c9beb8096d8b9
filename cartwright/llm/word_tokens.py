"""Tokenization with a `tokenizers` file, caching token ids per distinct word on each worker."""

import json
import re
import string
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from cartwright.llm.word_table import WordTable

# Matches a-z and the lowercase Latin-1 letters whose two UTF-8 bytes are both printable.
_PLAIN_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\xa1-\xac\xae-\xb6\xb8-\xbf])++")
_SPACE, _LETTER, _SIGN, _OTHER = range(4)
_CHAR_CLASSES = dict.fromkeys(string.whitespace, _SPACE) | dict.fromkeys(
    string.ascii_letters, _LETTER
)
_CHAR_CLASSES |= dict.fromkeys(string.punctuation, _SIGN)
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))

# Config of a tokenizer that ignores case and whitespace and splits letters from other characters.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class DocumentEncoder:
    """Encodes documents as `tokenizers` does without special tokens, then appends `end_id`.

    If the tokenizer is known not to merge across whitespace, texts are encoded word by word using
    a bounded cache. Falls back to full-text encoding for any other tokenizer, and for texts that
    contain an added token.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._is_wordwise = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _WORDWISE_NORMALIZERS and (config["pre_tokenizer"] or {}).get(
            "pretokenizers"
        ) == _WORDWISE_PRETOKENIZERS
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._end = np.array([end_id], "<u4")
        self.largest_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each UTF-8 text's token ids plus the end id, as a little-endian uint32 array."""
        cache_mask = [
            self._is_wordwise and not any(map(t.__contains__, self._added))
            for t in texts
        ]
        parts = [
            b"",
            *(text if use_cache else b"" for text, use_cache in zip(texts, cache_mask)),
            b"",
        ]
        joined = b" ".join(parts).lower()
        starts, stops = _find_word_boundaries(joined)
        ids, token_counts = self._words.ids(joined, starts, stops - starts)
        word_offsets = np.searchsorted(
            starts, np.cumsum([len(part) + 1 for part in parts])
        )
        spans = pairwise(np.append(0, np.cumsum(token_counts))[word_offsets])
        return [
            np.append(
                ids[start:stop] if use_cache else np.array(self._encode(text), "<u4"),
                self._end,
            )
            for text, use_cache, (start, stop) in zip(texts, cache_mask, spans)
        ]

    def _encode(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordTable:
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: bytes) -> list[int]:
            if not _PLAIN_LETTERS.fullmatch(word):
                return self._encode(word)
            # Fast path: for these words, preprocessing only maps each byte to a character.
            return [token.id for token in tokenize(word.decode("latin-1"))]

        return WordTable(encode_word)


def _find_word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each word. `text` must begin and end with a space.

    Words are split at ASCII whitespace, and where ASCII punctuation follows an ASCII letter.
    """
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    prev, curr = byte_classes[:-1], byte_classes[1:]
    is_boundary = (
        (prev == _SPACE) | (curr == _SPACE) | (prev == _LETTER) & (curr == _SIGN)
    )
    return tuple(
        np.flatnonzero(is_boundary & (side != _SPACE)) + 1 for side in (curr, prev)
    )
