"""Document tokenization using a byte-level BPE file from the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm.arrays import flatten_bytes, lengths_to_offsets, concat_ranges
from playmart.llm.tasks import map_texts, get_worker_cached
from playmart.llm.word_cache import WordCache

EOS_ID = 0
ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 1 << 19

_CACHE_BYTES = 128 << 20
_REMEMBERED_IDS = 1 << 24
_WORDS_PER_CALL = 256


def get_vocab_path(name: str) -> str:
    """Return the path of a vocabulary in ``TOKENIZER_DIR``, which must exist on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def resolve_tokenizer_path(tokenizer: str | None) -> str:
    """Return the given path, defaulting to the public 50,000-token byte-level BPE."""
    return tokenizer or get_vocab_path("byte_bpe_50k.json")


def token_count(documents: DataFrame, tokenizer: str | None = None) -> Column:
    """Count the tokens in each ``text``, including EOS. Null or empty text counts as 1."""
    tokenizer_path = resolve_tokenizer_path(tokenizer)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(get_encoder(tokenizer_path).encode(texts)[1]))

    return map_texts(documents, count_tokens, "long", SLICE_BYTES)


class Encoder:
    """Tokenizer wrapper that caches token ids per word and only tokenizes cache misses.

    Byte-level BPE never merges across pre-tokenizer boundaries, so text can be split at any of
    them. The number of cached ids is bounded; the whole cache is reset once it exceeds the limit.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if not _supports_word_splitting(self._tokenizer):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array(list(map(len, tokens)))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return EOS-terminated token ids and per-text offsets. Null text is treated as empty."""
        data, offsets = flatten_bytes(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_offsets = np.searchsorted(boundaries, offsets)
        if len(self._ids) > _REMEMBERED_IDS * ID_DTYPE.itemsize:
            self._forget()
        entries = self._cache.look_up(data, boundaries, self._learn)[:, 0]
        entries = np.insert(entries, word_offsets[1:], 1)
        starts = entries >> 32
        lengths = entries & 0xFFFF_FFFF
        token_offsets = lengths_to_offsets(lengths)[
            word_offsets + np.arange(len(offsets))
        ]
        return (
            np.frombuffer(self._ids, ID_DTYPE).take(concat_ranges(starts, lengths)),
            token_offsets,
        )

    def _forget(self) -> None:
        """Reset the cache, leaving only ``EOS_ID`` at index 0 of the id buffer."""
        self._cache = WordCache(1, np.int64, _CACHE_BYTES)
        self._ids = bytearray(np.array([EOS_ID], ID_DTYPE))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize words into the id buffer and return ``offset << 32 | length`` for each.

        Words are encoded in batches; token byte lengths are used to recover the word boundaries.
        """
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            batches, True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_DTYPE
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
        )
        starts = len(self._ids) // ID_DTYPE.itemsize + token_offsets[:-1]
        self._ids += ids.tobytes()
        return (starts << 32 | np.diff(token_offsets))[:, None]


def get_encoder(path: str) -> Encoder:
    """Return the cached encoder shared by all tasks on this Python worker."""
    return get_worker_cached(path, lambda: Encoder(path))


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the pre-tokenizer always splits, regardless of context.

    These fall between a visible character and a space or line feed, between a letter and ASCII
    punctuation, and after a single line feed. Bytes C2 and E1 to E3 may start Unicode whitespace.
    """
    is_visible = data > 0x20
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = data - np.uint8(ord("!")) <= ord("/") - ord("!")
    is_line_feed = data == 0x0A

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | is_line_feed[1:])
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_letter[2:]
    return is_boundary


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or not token.content.isascii()
            or _find_safe_boundaries(
                np.frombuffer(token.content.encode(), np.uint8)
            ).any()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
