"""Batch tokenization with a cache that avoids re-encoding repeated words."""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crewmart.llm.arrays import binary_array, sizes_to_offsets, to_utf8_buffer

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Byte class flags. Text is split at a space or newline (_GAP) followed by a word start (_LEAD),
# and between a letter (_LETTER) and punctuation (_MARK).
_GAP, _LEAD, _LETTER, _MARK = 1, 2, 4, 8

_WORDS_PER_CALL = 2048
_ID_LIST_TYPE = pa.list_(pa.uint32())


class CachingEncoder:
    """Produces the same IDs as a ``tokenizers`` tokenizer, without adding special tokens.

    A byte-level tokenizer always starts a new token at a space or newline followed by
    non-whitespace, and at punctuation after a letter. Text can therefore be split at these
    boundaries and looked up word by word. Token IDs are cached for the first ``cached_words``
    distinct words. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = 500_000):
        self._definition = tokenizer_json
        self._kinds = _build_byte_class_table(json.loads(tokenizer_json))
        self._limit = cached_words if any(self._kinds) else 0
        self._tokenizer: Tokenizer | None = None
        self._token_bytes = np.zeros(0, np.int64)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text offsets. Null texts are treated as empty."""
        if self._tokenizer is None:
            self._load()
        data, text_offsets = to_utf8_buffer(texts)
        splits = self._cuts(data, text_offsets)
        num_cached = len(self._words)
        indexed = pc.dictionary_encode(
            pa.concat_arrays([self._words, binary_array(data, splits)])
        )
        words = indexed.dictionary
        new_ids = [
            self._encode_words(words[start : start + _WORDS_PER_CALL])
            for start in range(num_cached, len(words), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids, *new_ids])
        self._words, self._ids = words[: self._limit], ids[: self._limit]

        ids_by_word = ids.take(indexed.indices[num_cached:])
        id_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(splits, text_offsets)
        ]
        return ids_by_word.values.to_numpy(), id_offsets.astype(np.int64)

    def _load(self) -> None:
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        byte_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (byte_classes[:-1] & _GAP > 0) & (
            byte_classes[1:] & _LEAD > 0
        )
        # Ignore the lookahead from a text's last byte, since it reads into the next text.
        is_boundary[text_offsets - 1] = False
        # A space is part of the following word, but a newline is split off on its own.
        is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == ord("\n"))
        is_boundary[1:-1] |= (byte_classes[:-1] & _LETTER > 0) & (
            byte_classes[1:] & _MARK > 0
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word.

        For speed, words whose leading space guarantees a token boundary are concatenated and
        encoded as one text. The rest are encoded individually.
        """
        try:
            words = words.cast(pa.large_string())
        except pa.ArrowInvalid:
            words = pa.array(
                [word.decode(errors="replace") for word in words.to_pylist()]
            )
        data, offsets = to_utf8_buffer(words)
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        has_word_start = np.frombuffer(self._kinds, np.uint8)[second_bytes] & _LEAD > 0
        can_concat = (
            (data[offsets[:-1]] == ord(" ")) & (np.diff(offsets) > 1) & has_word_start
        )

        concatenated, word_offsets = to_utf8_buffer(words.filter(can_concat))
        texts = [
            concatenated.tobytes().decode(),
            *words.filter(~can_concat).to_pylist(),
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.array(encodings[0].ids, np.uint32)
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        id_arrays = [
            pa.ListArray.from_arrays(id_offsets, ids),
            pa.array([encoding.ids for encoding in encodings[1:]], _ID_LIST_TYPE),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(~can_concat, kind="stable"))
        )


def _build_byte_class_table(config: dict) -> bytes:
    """Return the class flags of each byte, or all zeros if pre-splitting text is unsafe."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added = config.get("added_tokens") or []
    splits_at_spaces = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and all(token["content"].split() == [token["content"]] for token in added)
    )
    if not splits_at_spaces:
        return bytes(256)
    # Never split inside an added token or in the whitespace before it.
    contents = [token["content"].encode() for token in added]
    classes = {
        _GAP: set(b" \n"),
        _LEAD: set(range(256))
        - {*_WHITESPACE_LEAD_BYTES, *(content[0] for content in contents)},
        _LETTER: set(string.ascii_letters.encode()),
        _MARK: set(string.punctuation.encode()).difference(*contents),
    }
    return bytes(
        sum(flag for flag in classes if code in classes[flag]) for code in range(256)
    )
