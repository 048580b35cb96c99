"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallygram.llm.batches import slice_text_batches
from tallygram.llm.documents import decodable

ID_BYTES = 4

_WORD_CACHE_BYTES = 32 << 20
_PUNCTUATION = ".,"
_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = re.compile(f"{_PLAIN_LETTER}+")
_CHUNK_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition file and its end-of-document token id.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable; executors do not need access to it. Set
    ``word_by_word`` for a tokenizer that discards whitespace and encodes each run of letters independently.
    Token ids are then cached per word, which gives the same result several times faster.
    """

    file: str
    end_id: int
    word_by_word: bool = False
    folder: str | None = None

    def definition(self) -> str:
        return Path(self.folder or os.environ["TOKENIZER_DIR"], self.file).read_text(
            encoding="utf-8"
        )


WORD_BPE = Vocabulary("word_bpe_49k.json", end_id=1, word_by_word=True)


class _Encoder:
    """Encodes texts as packed token ids."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        return list(map(self.encode_one, texts.to_pylist()))

    def encode_one(self, text: str) -> bytes:
        return _pack_ids(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


class _CachingWordEncoder(_Encoder):
    """Caches token ids per word. Equivalent to ``_Encoder`` for tokenizers that encode words independently."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.model = self.tokenizer.model
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())
        self.mark_ids = pa.array(map(self.encode_one, _PUNCTUATION), pa.binary())
        # Normalize and pre-tokenize each plain letter up front, so plain words can be passed directly to the model.
        normalize = (
            self.tokenizer.normalizer.normalize_str
            if self.tokenizer.normalizer
            else str
        )
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        self.spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in letters
        }

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        # Strip a trailing period or comma so a word uses the same cache entry with or without it.
        has_punctuation = pc.match_substring_regex(
            dict_encoded.dictionary, f"{_PLAIN_LETTER}[{_PUNCTUATION}]$"
        )
        stripped_words = pc.if_else(
            has_punctuation,
            pc.ascii_rtrim(dict_encoded.dictionary, _PUNCTUATION),
            dict_encoded.dictionary,
        )
        punctuation_ids = self.mark_ids.take(
            pc.index_in(
                pc.utf8_slice_codeunits(dict_encoded.dictionary, -1),
                pa.array(list(_PUNCTUATION)),
            )
        )
        token_ids = pc.binary_join_element_wise(
            self._look_up(stripped_words),
            pc.if_else(has_punctuation, punctuation_ids, b""),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, token_ids.take(dict_encoded.indices)
            ),
            b"",
        ).to_pylist()

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        dict_encoded = words.dictionary_encode()
        # Build the hash table from this batch's words and probe it with the much larger cache.
        is_cache_hit = pc.is_in(self.known_words, dict_encoded.dictionary)
        cached_words = self.known_words.filter(is_cache_hit)
        cached_ids = self.known_ids.filter(is_cache_hit)
        new_words = dict_encoded.dictionary.filter(
            pc.invert(pc.is_in(dict_encoded.dictionary, cached_words))
        )
        new_ids = pa.array(
            map(self._encode_word, new_words.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        # Frequent words appear early, so skipping inserts once the cache is full barely affects the hit rate.
        if self.known_words.nbytes + self.known_ids.nbytes < _WORD_CACHE_BYTES:
            self.known_words = pa.concat_arrays([self.known_words, new_words])
            self.known_ids = pa.concat_arrays([self.known_ids, new_ids])
        word_indices = pc.index_in(
            dict_encoded.dictionary, pa.concat_arrays([cached_words, new_words])
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(
            word_indices.take(dict_encoded.indices)
        )

    def _encode_word(self, word: str) -> bytes:
        if not _PLAIN_WORD.fullmatch(word):
            return self.encode_one(word)
        return _pack_ids(
            [token.id for token in self.model.tokenize(word.translate(self.spelling))]
        )


def _pack_ids(token_ids: list[int]) -> bytes:
    return pack(f"<{len(token_ids)}I", *token_ids)


def tokenize_into_chunks(
    docs: DataFrame, max_tokens: int, vocabulary: Vocabulary = WORD_BPE
) -> DataFrame:
    """Tokenize each full text, append the end-of-document token, and split into chunks of up to ``max_tokens``.

    Each chunk has ``doc_id``, its token offset (``start``), ``length``, ``doc_tokens``, and ``ids`` packed as
    little-endian uint32 values. A null or empty text produces only the end-of-document token. A null ``doc_id``
    is passed through, and duplicate rows are chunked independently.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition()}
    )
    texts = docs.select(docs["doc_id"].cast("long"), decodable("text"))
    return texts.mapInArrow(
        partial(
            _cut, shared=broadcast_state, vocabulary=vocabulary, max_tokens=max_tokens
        ),
        _CHUNK_SCHEMA,
    )


def _cut(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    vocabulary: Vocabulary,
    max_tokens: int,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = (
            _CachingWordEncoder if vocabulary.word_by_word else _Encoder
        )(shared.value["definition"])
    encoder = shared.value["encoder"]
    for batch in slice_text_batches(batches, ["text"]):
        chunks = []
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            token_ids += _pack_ids([vocabulary.end_id])
            n_tokens = len(token_ids) // ID_BYTES
            for start in range(0, n_tokens, max_tokens):
                end = min(start + max_tokens, n_tokens)
                chunks.append(
                    (
                        doc_id,
                        start,
                        end - start,
                        n_tokens,
                        token_ids[start * ID_BYTES : end * ID_BYTES],
                    )
                )
        *int_columns, token_ids = zip(*chunks)
        columns = [
            *(pa.array(values, pa.int64()) for values in int_columns),
            pa.array(token_ids, pa.binary()),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
        )
        # Arrow's memory pool would otherwise retain the buffers from every slice for reuse.
        pa.default_memory_pool().release_unused()
