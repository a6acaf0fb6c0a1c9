"""Run a pretrained tokenizer in Spark tasks.

Most words in a corpus are repeats. Where the tokenizer's configuration guarantees that no token
spans certain boundaries, texts are split into pieces there and only uncached pieces are tokenized.
The resulting ids are identical to those from tokenizing the whole text.
"""

import hashlib
import json
import os
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from citeloom.llm.arrays import (
    lengths_to_bounds,
    bytes_isin,
    bytes_to_texts,
    texts_to_bytes,
    to_list_array,
)

MAX_FILE_BYTES = 128 * 2**20
# Each batch scans the entire piece cache, so large batches are more efficient.
ENCODE_BYTES = 4 * 2**20
ID_LISTS = pa.list_(pa.int32())

# Tokenizer pipeline steps that allow splitting texts safely. One of the word splitters is required.
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOCAL_NORMALIZERS = ({"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_SPACE)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT_RULE = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_SPLITTERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT_RULE, _BYTE_LEVEL | {"use_regex": False}],
)

_SPACES, _PUNCTUATION = b" \n", b".,;:!?"
# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEAD_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_CONTINUATION_BYTES = range(0x80, 0xC0)


def tokenizer_file(name: str, base_dir: str | None = None) -> str:
    """Resolve a tokenizer path against `base_dir`, which defaults to `$TOKENIZER_DIR`."""
    if os.path.isabs(name):
        return name
    return os.path.join(base_dir or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A `tokenizers` (.json) or `sentencepiece` (.model) file, broadcast to the executors.

    The file is read on the driver, and each Python worker loads it once per job. Encoding adds no
    special tokens and applies no truncation or padding.
    """

    def __init__(
        self, spark: SparkSession, path: str, control_tokens: Sequence[str] = ()
    ):
        file = Path(path)
        if (
            file.suffix not in (".json", ".model")
            or file.stat().st_size > MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{path} is no .json or .model file of up to {MAX_FILE_BYTES} bytes"
            )
        content = file.read_bytes()
        self.is_json = file.suffix == ".json"
        self._control_tokens = list(control_tokens)
        library = tokenizers if self.is_json else sentencepiece
        metadata = json.dumps(
            [library.__name__, library.__version__, self._control_tokens]
        )
        self.version = hashlib.sha256(metadata.encode() + content).hexdigest()
        self._worker_state = spark.sparkContext.broadcast({"content": content})
        tokenizer = self._load(content)
        self.size = (
            tokenizer.get_vocab_size() if self.is_json else tokenizer.vocab_size()
        )
        config = json.loads(tokenizer.to_str()) if self.is_json else None
        self.can_cut = self.is_json and _supports_chunking(config)
        self.collapses_space = self.can_cut and _COLLAPSE_SPACE in _steps(
            config["normalizer"]
        )

    def loaded(self):
        """Return the underlying library tokenizer, loading it on first use."""
        state = self._worker_state.value
        if "loaded" not in state:
            state["loaded"] = self._load(state["content"])
        return state["loaded"]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        tokenizer = self.loaded()
        if not self.is_json:
            return pa.array(
                tokenizer.encode(texts.to_pylist(), num_threads=1), ID_LISTS
            )
        if not self.can_cut:
            encodings = (
                tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            return pa.array([encoding.ids for encoding in encodings], ID_LISTS)
        return self._piece_encoder().encode(texts)

    def encode_with_offsets(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the token ids of each text and each token's start and end character offsets.

        Offsets are relative to the concatenated texts. If a character is split across tokens, each
        of those tokens spans the whole character.
        """
        if (
            self.can_cut
            and (byte_lengths := self._piece_encoder().token_bytes) is not None
        ):
            ids = self.encode(texts)
            byte_bounds = lengths_to_bounds(byte_lengths[ids.values.to_numpy()])
            char_offsets = lengths_to_bounds(
                ~bytes_isin(texts_to_bytes(texts)[0], _CONTINUATION_BYTES)
            )
            return (
                ids,
                char_offsets[byte_bounds[:-1] + 1] - 1,
                char_offsets[byte_bounds[1:]],
            )
        ids = []
        offsets = [np.zeros((0, 2), np.int64)]
        text_offset = 0
        for text in texts.to_pylist():
            encoding = self.loaded().encode(text, add_special_tokens=False)
            ids.append(encoding.ids)
            offsets.append(
                text_offset + np.array(encoding.offsets, np.int64).reshape(-1, 2)
            )
            text_offset += len(text)
        return pa.array(ids, ID_LISTS), *np.concatenate(offsets).T

    def _piece_encoder(self) -> "PieceEncoder":
        state = self._worker_state.value
        if "pieces" not in state:
            state["pieces"] = PieceEncoder(self.loaded())
        return state["pieces"]

    def _load(self, content: bytes):
        if not self.is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=content)
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The post-processor would only add special tokens or trim whitespace from the offsets.
        tokenizer.post_processor = None
        tokenizer.add_special_tokens(self._control_tokens)
        return tokenizer


class PieceEncoder:
    """Encodes texts piece by piece, caching up to `max_bytes` of pieces and their token ids."""

    _PIECES_PER_CALL = 512

    def __init__(self, tokenizer: tokenizers.Tokenizer, max_bytes: int = 32 * 2**20):
        self._tokenizer = tokenizer
        self._max_bytes = max_bytes
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._word_starts = _VISIBLE_LEAD_BYTES - {
            token.content.encode()[0] for token in added_tokens
        }
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LISTS)
        self._uses = np.zeros(0, np.int32)
        self.token_bytes = _token_byte_lengths(tokenizer)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, bounds = texts_to_bytes(texts)
        splits = self._cuts(data, bounds)
        pieces = bytes_to_texts(data, splits).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(splits, bounds)]
        )

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Find split offsets before a word's leading space and between a letter and punctuation."""
        is_split = self._leads_word(data, bounds)
        after_letter = bytes_isin(data[:-1], string.ascii_letters.encode())
        is_split[1:-1] |= after_letter & bytes_isin(data[1:], _PUNCTUATION)
        is_split[bounds] = True
        return np.flatnonzero(is_split)

    def _leads_word(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_word_start = np.append(bytes_isin(data, self._word_starts), False)
        is_word_start[bounds] = False
        return np.append(bytes_isin(data, _SPACES) & is_word_start[1:], False)

    def _ids_of(self, unique_pieces: pa.Array) -> pa.ListArray:
        while self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_rarer_half()
        batch_indices = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_joinable = self._can_join(unique_pieces.take(misses))
        misses = np.append(misses[is_joinable], misses[~is_joinable])
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(unique_pieces.take(misses), is_joinable.sum())
        return self._ids.take(cache_indices)

    def _can_join(self, pieces: pa.Array) -> np.ndarray:
        """Flag pieces that can be concatenated and encoded as one text, which is twice as fast."""
        if self.token_bytes is None:
            return np.zeros(len(pieces), bool)
        data, bounds = texts_to_bytes(pieces)
        return self._leads_word(data, bounds)[bounds[:-1]]

    def _learn(self, misses: pa.Array, n_joinable: int) -> None:
        ids = [self._ids]
        for pieces, encode in (
            (misses[:n_joinable], self._encode_joined),
            (misses[n_joinable:], self._encode),
        ):
            starts = range(0, len(pieces), self._PIECES_PER_CALL)
            ids += [
                encode(pieces.slice(start, self._PIECES_PER_CALL)) for start in starts
            ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays(ids)
        self._uses = np.append(self._uses, np.ones(len(misses), np.int32))

    def _encode(self, pieces: pa.Array) -> pa.ListArray:
        words = pieces.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoding.ids, np.int32), lengths_to_bounds(lengths)
        )

    def _encode_joined(self, pieces: pa.Array) -> pa.ListArray:
        data, bounds = texts_to_bytes(pieces)
        text = data.tobytes().decode()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return to_list_array(
            ids, np.searchsorted(lengths_to_bounds(self.token_bytes[ids]), bounds)
        )

    def _forget_rarer_half(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._pieces, self._ids = self._pieces.take(most_used), self._ids.take(
            most_used
        )
        self._uses = self._uses[most_used] // 2


def _token_byte_lengths(tokenizer: tokenizers.Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the tokenizer preserves every byte."""
    byte_level = tokenizers.pre_tokenizers.ByteLevel
    vocabulary = tokenizer.get_vocab()
    is_lossless = tokenizer.normalizer is None and isinstance(
        tokenizer.pre_tokenizer, byte_level
    )
    if not is_lossless or not vocabulary.keys() >= set(byte_level.alphabet()):
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths


def _steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _supports_chunking(config: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        uses_context = any(
            token[key] for key in ("lstrip", "rstrip", "single_word", "normalized")
        )
        delimiters = string.whitespace + _PUNCTUATION.decode()
        return not uses_context and set(token["content"]).isdisjoint(delimiters)

    return (
        all(step in _LOCAL_NORMALIZERS for step in _steps(config["normalizer"]))
        and _steps(config["pre_tokenizer"]) in _WORD_SPLITTERS
        and all(map(is_split_safe, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
