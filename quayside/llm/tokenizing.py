"""Batch tokenization inside Spark tasks, using the ``tokenizers`` library.

Most tokenizers never produce a token that crosses a word boundary. For those, each worker encodes
each distinct word once and caches the result, which gives the same ids many times faster. Any
other tokenizer falls back to encoding whole texts.
"""

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quayside.llm.batches import (
    binary_array,
    rebatch_by_text_bytes,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from quayside.llm.winnowing import word_hashes

# Token ids are transferred and stored as little-endian unsigned 32-bit integers.
ID = np.dtype("<u4")

_BATCH_BYTES = 2**22
_MAX_KNOWN_BYTES = 2**25
_SIEVE_SLOTS = 2**21
# Tokenizer pipeline steps that are known to process each word independently.
_LOWERCASE = {"type": "Lowercase"}
_COMPOSE = {"type": "NFC"}
_EVEN_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_MAP_BYTES = {"type": "ByteLevel", "add_prefix_space": False}
_SPLIT_KEEPING_SPACES = _MAP_BYTES | {"use_regex": True}
_SPLIT_DROPPING_SPACES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Matches a word that those steps never split.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTED = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SPELLING = np.arange(256, dtype="<u2")
_BYTE_SPELLING[_UNPRINTED] = 256 + np.arange(len(_UNPRINTED))


class TextEncoder:
    """An encoder that reads a tokenizer file on the driver and broadcasts it for use in tasks.

    Texts are not truncated or padded, and the only token added is ``end_id`` after each text.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text``, yielding each batch, its concatenated ids and per-row token counts."""
        # Workers reuse their copy of a broadcast across tasks, so the word cache persists too.
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = CachingTokenizer(worker_state["definition"])
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            ids, offsets = worker_state["tokenizer"].encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1
        pa.default_memory_pool().release_unused()


class CachingTokenizer:
    """A tokenizer with a size-limited word cache. Cached entries are never evicted."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._known = pa.record_batch(
            {name: pa.array([], pa.binary()) for name in ("word", "ids")}
        )
        self._known_slots = np.zeros(0, np.int64)

        config = json.loads(definition)
        normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
        pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        self._lowers = _LOWERCASE in normalizers
        self._drops_spaces = _steps_match(
            pre_tokenizers, [_SPLIT_DROPPING_SPACES, _MAP_BYTES]
        )
        self.by_word = (
            all(step in (_LOWERCASE, _COMPOSE, _EVEN_SPACES) for step in normalizers)
            and (
                self._drops_spaces
                or _steps_match(pre_tokenizers, [_SPLIT_KEEPING_SPACES])
            )
            and not config["model"].get("dropout")
            and all(map(_is_delimited_special_token, config["added_tokens"]))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        data, offsets = get_bytes_and_offsets(texts)
        if self.by_word and self._drops_spaces:
            # With whitespace dropped, a word has the same ids after a newline as after a space.
            data = np.frombuffer(data.tobytes().replace(b"\n", b" "), np.uint8)
        boundaries = (
            _find_word_boundaries(data, offsets) if self.by_word else np.unique(offsets)
        )
        words = binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Prune most cached words with a hash filter, then look up the rest in the smaller input.
        hash_filter = np.zeros(_SIEVE_SLOTS, bool)
        hash_filter[_hash_to_filter_slots(words)] = True
        candidates = np.flatnonzero(hash_filter.take(self._known_slots))
        positions = pc.index_in(self._known["word"].take(candidates), words).fill_null(
            len(words)
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[positions.to_numpy()] = candidates
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        new_words = words.take(misses).cast(pa.string())
        is_plain = (
            np.asarray(pc.match_substring_regex(new_words, _PLAIN_WORD)) & self.by_word
        )
        cache_batches = [self._known]
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_any),
        ):
            cache_indices[misses[mask]] = sum(map(len, cache_batches)) + np.arange(
                mask.sum()
            )
            ids = _pack_token_ids(
                encode(new_words.filter(mask).to_numpy(zero_copy_only=False))
            )
            cache_batches.append(
                pa.record_batch({"word": words.take(misses[mask]), "ids": ids})
            )
        cache = pa.concat_batches(cache_batches)
        if cache.nbytes <= _MAX_KNOWN_BYTES:
            slots = _hash_to_filter_slots(cache["word"][len(self._known) :])
            self._known, self._known_slots = cache, np.append(self._known_slots, slots)
        return cache["ids"].take(cache_indices[:-1])

    def _encode_any(self, texts: np.ndarray) -> Iterator[list[int]]:
        return (
            self._library.encode(text, add_special_tokens=False).ids for text in texts
        )

    def _encode_plain(self, words: np.ndarray) -> Iterator[list[int]]:
        """Encode words directly with the tokenizer's model to avoid the cost of offset tracking."""
        text = "0".join(words)
        text = text.lower() if self._lowers else text
        text = text.replace(" ", "") if self._drops_spaces else text
        mapped_bytes = _BYTE_SPELLING[np.frombuffer(text.encode(), np.uint8)].tobytes()
        mapped_words = filter(None, mapped_bytes.decode("utf-16le").split("0"))
        tokenized = map(self._library.model.tokenize, mapped_words)
        return ([token.id for token in tokens] for tokens in tokenized)


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _steps_match(steps: list[dict], specs: list[dict]) -> bool:
    pairs = zip(steps, specs, strict=False)
    return len(steps) == len(specs) and all(
        step.items() >= spec.items() for step, spec in pairs
    )


def _is_delimited_special_token(added_token: dict) -> bool:
    """Return whether a special token looks like ``<|end|>``, which no word boundary splits."""
    uses_context = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return not uses_context and bool(
        re.fullmatch(r"<[A-Za-z|_]+>", added_token["content"])
    )


def _hash_to_filter_slots(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    return word_hashes(data, offsets[:-1], np.diff(offsets)).view(np.int64) & (
        _SIEVE_SLOTS - 1
    )


def _pack_token_ids(sequences: Iterable[list[int]]) -> pa.Array:
    ids, lengths = [], []
    for sequence in sequences:
        ids += sequence
        lengths.append(len(sequence))
    return binary_array(np.array(ids, ID), lengths_to_offsets(lengths))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace starts and punctuation after a letter."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three with E1, E2 or E3.
    is_non_space = prev_bytes > ord(" ")
    is_non_space[1:] &= prev_bytes[:-1] != 0xC2
    is_non_space[2:] &= (prev_bytes[:-2] < 0xE1) | (prev_bytes[:-2] > 0xE3)
    lowercased = prev_bytes | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (next_bytes >= ord("!")) & (next_bytes <= ord("/"))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
