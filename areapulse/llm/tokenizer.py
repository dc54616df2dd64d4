"""Batch tokenization that matches the tokenizers library exactly, with a per-word cache to avoid repeated merges."""

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from areapulse.llm.batches import flatten_bytes

ID_TYPE = np.dtype("<u4")
TOKENIZER_CHUNK_BYTES = 4 << 20
MAX_CACHED_WORDS = 750_000

# Text is split between a word and any of these delimiters, and before a space that follows a visible character.
_DELIMITER_BYTES = b'\t\n\r !"#$%&()*,.:;?'
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+".replace("İ", ""))

# Normalizers and pre-tokenizers known not to depend on context across those split points.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_PRE_TOKENIZERS = [
    [_BYTE_LEVEL_CONFIG | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL_CONFIG | {"use_regex": False},
    ],
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes full texts, appending ``end_id`` to each but no other special tokens. Null texts are treated as empty.

    Create it on the driver from a tokenizer JSON file and use it in tasks. If the tokenizer is known to process words
    independently, texts are split into words and their token ids are cached. Otherwise texts are encoded whole.
    Special token strings in the input are encoded as special tokens unless ``specials_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = end_id
        self._specials_as_text = specials_as_text
        self._spelling = (
            _spelling(tokenizer) if _treats_words_separately(tokenizer) else None
        )
        # Python workers reuse broadcast values, so the word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into that array."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = (
            _find_split_offsets(data, text_offsets)
            if self._spelling
            else np.unique(text_offsets)
        )
        chunks = pa.Array.from_buffers(
            pa.large_binary(),
            len(split_offsets) - 1,
            [None, pa.py_buffer(split_offsets), pa.py_buffer(data)],
        )
        dict_encoded = chunks.dictionary_encode()
        cache = self._shared.value[1]
        packed_ids = [
            cache.get(chunk) or self._learn(chunk)
            for chunk in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_bytes, chunk_offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        token_offsets = (
            chunk_offsets[np.searchsorted(split_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        return np.insert(
            id_bytes.view(ID_TYPE), token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _learn(self, chunk: bytes) -> bytes:
        tokenizer, cache = self._shared.value
        text = chunk.decode(errors="replace")
        if self._spelling and _PLAIN_WORD.fullmatch(text):
            token_ids = [
                token.id
                for token in tokenizer.model.tokenize(text.translate(self._spelling))
            ]
        else:
            tokenizer.encode_special_tokens = self._specials_as_text
            token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = np.array(token_ids, ID_TYPE).tobytes()
        if len(chunk) <= 32 and len(cache) < MAX_CACHED_WORDS:
            cache[chunk] = packed_ids
        return packed_ids


def _treats_words_separately(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return config[stage].get(sequence_key, [config[stage]]) if config[stage] else []

    return (
        get_steps("pre_tokenizer", "pretokenizers") in _LOCAL_PRE_TOKENIZERS
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<[\w|/]+>", added_token["content"], re.ASCII)
            and not added_token["rstrip"]
            for added_token in config["added_tokens"]
        )
    )


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from letters and a leading space to their normalized, pre-tokenized forms.

    This allows plain words to be passed directly to the tokenizer model.
    """

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    return {ord(letter): preprocess(letter) for letter in _LETTERS} | {
        ord(" "): preprocess(" a").removesuffix("a")
    }


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of split points within texts that no token can span."""
    is_delimiter = np.isin(np.arange(256), list(_DELIMITER_BYTES))
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(is_delimiter.tobytes()), bool)
    )
    prev_byte = data.take(delimiter_offsets - 1, mode="clip")
    lead_byte = data.take(delimiter_offsets - 2, mode="clip")
    after_letter = ((prev_byte | 0x20) - ord("a") < 26) | (
        (lead_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    )
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[
        delimiter_offsets[
            after_letter | (after_visible & (data[delimiter_offsets] == 0x20))
        ]
    ] = True
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
