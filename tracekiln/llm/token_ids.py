"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import hashlib
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tracekiln.llm.ragged import RaggedArray, lengths_to_offsets
from tracekiln.llm.words import SPACE, WordTokenCache

_WORDS_PER_STRING = 256


class Vocabulary:
    """A serialized tokenizer that is shipped with each job and loaded once per task.

    Encoding adds no special tokens and never truncates or pads. As in the library, a special token
    string in the input is encoded as that token, unless `special_strings_are_text` is set.
    """

    def __init__(self, content: bytes, special_strings_are_text: bool = False) -> None:
        self._content = content
        self._plain_specials = special_strings_are_text

    @classmethod
    def from_file(
        cls, path: Path | str, special_strings_are_text: bool = False
    ) -> Vocabulary:
        return cls(Path(path).read_bytes(), special_strings_are_text)

    def __getstate__(self) -> dict:
        return {"_content": self._content, "_plain_specials": self._plain_specials}

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self._content).hexdigest()

    @property
    def greatest_id(self) -> int:
        return len(self._token_lengths) - 1

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text as 32-bit token ids. The input must be valid UTF-8."""
        if not self._keeps_words_apart:
            return self._encode_whole(texts)
        return self._memo.encode(
            texts, self._sure_token_starts(texts), self._encode_words
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache()

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """Whether this is plain byte-level BPE, which tokenizes each word independently."""
        pre_tokenizer = self._library.pre_tokenizer
        model = self._library.model
        added = self._library.get_added_tokens_decoder().values()
        return (
            self._library.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                model.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
            )
            and all(
                token.content.isascii() and " " not in token.content for token in added
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word for token in added
            )
        )

    @cached_property
    def _added_tokens(self) -> re.Pattern[bytes]:
        added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, longest_first)).encode() or b"(?!)")

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        """Token lengths in characters, by id. Byte-level tokens have one character per byte."""
        vocab = self._library.get_vocab()
        lengths = np.zeros(max(vocab.values()) + 1, np.int32)
        lengths[list(vocab.values())] = [len(token) for token in vocab]
        return lengths

    def _encode_words(self, words: list[bytes]) -> RaggedArray:
        """Encode words, concatenating space-prefixed ones to reduce tokenizer call overhead."""
        packed = RaggedArray.from_binary(pa.array(words, pa.binary()))
        can_concat = ((packed.values == SPACE) & self._sure_token_starts(packed))[
            packed.starts
        ]
        can_concat[::_WORDS_PER_STRING] = False
        strings = RaggedArray(
            packed.values, packed.offsets[np.append(~can_concat, True)]
        )
        ids = self._encode_whole(strings).values
        token_starts = lengths_to_offsets(self._token_lengths[ids])
        return RaggedArray(ids, np.searchsorted(token_starts, packed.offsets))

    def _encode_whole(self, texts: RaggedArray) -> RaggedArray:
        strings = [text.tobytes().decode() for text in texts]
        encodings = self._library.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return RaggedArray.from_lengths(ids, [len(encoding) for encoding in encodings])

    def _sure_token_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return a mask of bytes where the byte-level regex starts a token regardless of context.

        A token starts at a space or newline before a visible ASCII character, after such a newline,
        and at an ASCII non-letter following an ASCII letter, except around added tokens.
        """
        values = texts.values
        is_visible = np.append(
            values - np.uint8(ord("!")) <= ord("~") - ord("!"), False
        )
        is_visible[texts.offsets] = False
        is_letter = (values | 0x20) - np.uint8(ord("a")) < 26
        is_last_newline = (values == ord("\n")) & is_visible[1:]
        starts = (
            (values == SPACE) & is_visible[1:]
            | is_last_newline
            | np.roll(is_last_newline, 1)
        )
        starts |= np.roll(is_letter, 1) & ~is_letter & (values < 0x80)
        for match in self._added_tokens.finditer(values):
            starts[max(match.start() - 1, 0) : match.end()] = False
        return starts
