"""Run public tokenizers in Spark tasks: Hugging Face tokenizers (`.json`) and SentencePiece (`.model`).

Token ids always match the library's output, without added special tokens, truncation or padding.
Special token strings inside a text get the library's default handling.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from platewise.llm.arrays import (
    BLOCK_BYTES,
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHED_WORDS = 750_000
_CACHED_IDS = 8_000_000
_WORDS_PER_CALL = 256

_WORD_END = re.compile(r"(?<=[^\W_])(?= )")

# Tokenizer steps as serialized in a .json file: normalizers that never act across the boundary before
# a space, and the pre-tokenizer that splits into words, digits and symbols and drops all whitespace.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a vocabulary file, by default `$TOKENIZER_DIR/byte_bpe_50k.json`, to the tasks for `open_encoder`."""
    path = os.fspath(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    if not path.endswith((".json", ".model")):
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast((path, file.read()))


def load_encoder(tokenizer_broadcast: Broadcast) -> Encoder:
    path, content = tokenizer_broadcast.value
    if path.endswith(".model"):
        return SentencePieceEncoder(content)
    return _encoder_class(json.loads(content))(content)


class Encoder:
    """Base encoder. `stable_boundary` matches where the two sides are guaranteed to tokenize independently."""

    n_ids: int
    stable_boundary = re.compile(r"(?!)")

    def ids(self, text: str) -> list[int]:
        raise NotImplementedError

    def token_ends(self, text: str) -> np.ndarray:
        """Return the end offset of each token, in code points."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        ids_per_text = [
            np.array(self.ids(text), np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def encode_with_end(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class SentencePieceEncoder(Encoder):
    """SentencePiece encoder. Word ends are stable boundaries if no piece has a space after another character."""

    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content)
        self.n_ids = self._model.get_piece_size()
        if not any(
            "▁" in piece.lstrip("▁")
            for piece in self._model.id_to_piece(list(range(self.n_ids)))
        ):
            self.stable_boundary = _WORD_END

    def ids(self, text: str) -> list[int]:
        return self._model.encode(text)

    def token_ends(self, text: str) -> np.ndarray:
        return np.array(
            [
                end
                for _, end in self._model.encode(text, out_type="offset_mapping")[
                    "offsets"
                ]
            ],
            np.int64,
        )


class JsonEncoder(Encoder):
    """Generic encoder for any Hugging Face tokenizer. Assumes no stable boundaries."""

    def __init__(self, content: bytes) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = self._tokenizer.get_vocab_size()

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def token_ends(self, text: str) -> np.ndarray:
        return np.array(
            [
                end
                for _, end in self._tokenizer.encode(
                    text, add_special_tokens=False
                ).offsets
            ],
            np.int64,
        )


class WordEncoder(JsonEncoder):
    """Encoder for tokenizers that drop whitespace and encode each word independently."""

    stable_boundary = _WORD_END


class ByteLevelEncoder(JsonEncoder):
    """Byte-level BPE encoder with a per-task word cache.

    BPE merges only within pre-tokens, which come from a fixed regex without lookbehind. No pre-token
    contains whitespace after another character, or punctuation after a letter or digit, and a space
    before another character always starts one. Texts are split into *words* at these boundaries, and
    only cache misses are passed to the tokenizer.
    """

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        added_tokens = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        punctuation = "".join(
            sorted(
                set(string.punctuation + "。，、！？")
                - set("".join(added_tokens.values()))
            )
        )
        self.stable_boundary = re.compile(
            rf"(?<=\S)(?=[ \n])|(?<=[0-9A-Za-zぁ-ん一-龥가-힣])(?=[{re.escape(punctuation)}\n])"
        )
        self._cuts_before, self._cuts_between = _build_boundary_tables(
            punctuation, list(added_tokens.values())
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.encode()) for token in added_tokens.values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flat_bytes(texts)
        id_chunks = [np.empty(0, np.uint32)]
        id_offsets = np.zeros(len(text_offsets), np.int64)
        for boundaries in self._word_bounds(data, text_offsets):
            ids, word_offsets = self._encode_words(binary_array(data, boundaries))
            id_offsets += word_offsets[
                np.minimum(
                    np.searchsorted(boundaries, text_offsets), len(boundaries) - 1
                )
            ]
            id_chunks.append(ids)
        return np.concatenate(id_chunks), id_offsets

    def _word_bounds(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the byte offsets of all word boundaries in batches of bounded size."""
        is_boundary = np.zeros(len(data) + 1, bool)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary[: len(byte_pairs)] = self._cuts_before[byte_pairs]
        is_boundary[1 : len(byte_pairs) + 1] |= self._cuts_between[byte_pairs]
        is_boundary[np.maximum(text_offsets - 1, 0)] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for start in range(0, len(boundaries) - 1, BLOCK_BYTES // 4):
            yield boundaries[start : start + BLOCK_BYTES // 4 + 1]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _CACHED_WORDS or len(self._ids) > _CACHED_IDS:
            self._forget()
        dict_array = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(dict_array.dictionary.take(cache_misses))
        starts = self._bounds[cache_indices]
        codes = dict_array.indices.to_numpy()
        lengths = (self._bounds[cache_indices + 1] - starts)[codes]
        return self._ids[concat_ranges(starts[codes], lengths)], lengths_to_offsets(
            lengths
        )

    def _learn(self, words: pa.Array) -> None:
        ids: list[int] = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).view(pa.string()).to_pylist()
            ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        new_ids = np.array(ids, np.uint32)
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[new_ids]), flat_bytes(words)[1][1:]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, new_ids])

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)


def _build_boundary_tables(
    punctuation: str, added_tokens: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Build two lookup tables by byte pair: whether a word starts before the pair, and between its bytes."""
    # Leading bytes of all UTF-8 whitespace characters.
    space_lead_bytes = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}
    before, between = np.zeros((2, 256, 256), bool)
    before[
        ord(" "),
        list(
            set(range(256))
            - space_lead_bytes
            - {token.encode()[0] for token in added_tokens}
        ),
    ] = True
    delimiters = list((punctuation + "\n").encode("ascii", "ignore"))
    between[
        np.ix_(list((string.ascii_letters + string.digits).encode()), delimiters)
    ] = True
    return before.ravel(), between.ravel()


def _encoder_class(settings: dict) -> type[JsonEncoder]:
    has_whitespace_sensitive_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"\s", token["content"])
        for token in settings.get("added_tokens", [])
    )
    if has_whitespace_sensitive_tokens or settings["model"].get("dropout"):
        return JsonEncoder
    if _is_plain_byte_level(settings):
        return ByteLevelEncoder
    return WordEncoder if _splits_into_words(settings) else JsonEncoder


def _splits_into_words(settings: dict) -> bool:
    normalizer = settings.get("normalizer")
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _LOCAL_NORMALIZERS for step in steps)
        and first == _WORD_SPLITTER
        and all(step["type"] == "ByteLevel" for step in rest)
    )


def _is_plain_byte_level(settings: dict) -> bool:
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    return (
        settings.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("unk_token", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )
