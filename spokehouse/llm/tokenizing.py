"""Tokenize texts and count their tokens in Arrow batches.

Texts are split at safe boundaries that no token can cross: before a space that follows a visible
character and is not the last character. Concatenating the parts' tokens gives the tokens of the full text.
This avoids passing long texts to the tokenizer library and lets recurring parts be encoded only once.
"""

import functools
import itertools
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    BATCH_BYTES,
    Ragged,
    balanced_slices,
    flatten_binary,
    lengths_to_offsets,
    release_unused_memory,
)
from spokehouse.llm.corpus import text_bytes

Encode = Callable[[list[str]], Ragged]

# Batch sizes for deduplicating parts across texts and for a single tokenizer call, respectively.
_SHARING_BYTES = 40 << 20
_CALL_BYTES = 8 << 10
# Maximum total size of the parts whose tokens are cached across batches.
_REMEMBERED_BYTES = 8 << 20

# Matches vocabulary entries that cross a word boundary, for each way that vocabularies represent a space.
_CROSS_BOUNDARY_PATTERN = re.compile("[^ ▁Ġ\\sĉ-čłÂ][ ▁Ġ]")
_PROBE_TEXTS = ["It's 12 o'clock,  they said.\n Then: naïve \tcafé . ", " a b", "a"]


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file, serialized with the tasks so executors need no local copy."""

    content: bytes
    is_sentencepiece: bool
    splits_safely: bool = True

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load a SentencePiece ``.model`` or Hugging Face tokenizers ``.json``, by default from ``$TOKENIZER_DIR``.

        Splitting is disabled if tokens can span words or if it changes the tokenization of the probe texts.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        with_splitting = cls(
            path.read_bytes(), is_sentencepiece=path.suffix == ".model"
        )
        without_splitting = replace(with_splitting, splits_safely=False)
        probe_texts = pa.array(_PROBE_TEXTS, pa.binary())
        split_ids, unsplit_ids = (
            next(Encoder(tokenizer).ids(probe_texts)).as_lists()
            for tokenizer in (with_splitting, without_splitting)
        )
        spans_words = any(
            map(_CROSS_BOUNDARY_PATTERN.search, without_splitting._vocabulary())
        )
        return (
            with_splitting
            if split_ids == unsplit_ids and not spans_words
            else without_splitting
        )

    def _vocabulary(self) -> Iterable[str]:
        if self.is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return map(model.id_to_piece, range(len(model)))
        return tokenizers.Tokenizer.from_buffer(self.content).get_vocab()


class Encoder:
    """Encodes texts with a tokenizer, without special tokens, truncation or padding.

    Tokens of the most frequent parts are held in a bounded cache, which saves time without affecting
    results. If the encoder is broadcast before first use, each Python worker initializes the library
    once and reuses the cache across all its tasks in the job.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        # SentencePiece prepends a space to its input, so one leading space must be stripped from each part.
        self._skip = int(tokenizer.is_sentencepiece)
        self._parts = pa.array([], pa.binary())
        self._uses = np.empty(0, np.int64)
        self._tokens = _flatten_token_ids([]).as_lists()

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        counts = []
        for codes, tokens in self._split(texts):
            counts.append(
                Ragged(
                    tokens.value_lengths().to_numpy()[codes.values], codes.offsets
                ).sums()
            )
        return np.concatenate(counts)

    def ids(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield the token ids of the texts in small batches, preserving input order."""
        for codes, tokens in self._split(texts):
            for rows in balanced_slices(codes.offsets, BATCH_BYTES // 8):
                offsets = codes.offsets[rows.start : rows.stop + 1]
                part_tokens = tokens.take(codes.values[offsets[0] : offsets[-1]])
                yield Ragged(
                    part_tokens.values.to_numpy(),
                    part_tokens.offsets.to_numpy()[offsets - offsets[0]].astype(
                        np.int64
                    ),
                )

    @functools.cached_property
    def _encode(self) -> Encode:
        if self._tokenizer.is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(
                model_proto=self._tokenizer.content
            )
            return lambda texts: _flatten_token_ids(model.encode(texts, num_threads=1))
        return _build_json_encoder(
            self._tokenizer.content, glues=self._tokenizer.splits_safely
        )

    def _split(self, texts: pa.Array) -> Iterator[tuple[Ragged, pa.ListArray]]:
        """Yield each batch's texts as dictionary codes of their parts, along with the tokens for each code."""
        for rows in balanced_slices(flatten_binary(texts).offsets, _SHARING_BYTES):
            codes, parts = self._numbered(texts[rows])
            uncached_batches = _iter_text_batches(parts[len(self._parts) :], self._skip)
            tokens = pa.concat_arrays(
                [
                    self._tokens,
                    *(self._encode(batch).as_lists() for batch in uncached_batches),
                ]
            )
            self._remember(
                parts, tokens, np.bincount(codes.values, minlength=len(parts))
            )
            yield codes, tokens

    def _numbered(self, texts: pa.Array) -> tuple[Ragged, pa.Array]:
        """Split and dictionary-encode the texts. Return the codes and the dictionary, with cached parts first."""
        chunks, part_counts = [self._parts], []
        for rows in balanced_slices(flatten_binary(texts).offsets, BATCH_BYTES):
            text = flatten_binary(
                pc.binary_replace_slice(texts[rows], 0, 0, " ")
                if self._skip
                else texts[rows]
            )
            boundaries = (
                _find_safe_boundaries(text)
                if self._tokenizer.splits_safely
                else np.unique(text.offsets)
            )
            chunks.append(Ragged(text.values, boundaries).as_binary())
            part_counts.append(np.diff(np.searchsorted(boundaries, text.offsets)))
        encoded_chunks = pa.chunked_array(chunks).dictionary_encode().chunks
        codes = np.concatenate(
            [
                np.empty(0, np.int32),
                *(chunk.indices.to_numpy() for chunk in encoded_chunks),
            ]
        )
        parts = encoded_chunks[-1].dictionary if encoded_chunks else self._parts
        return (
            Ragged(
                codes[len(self._parts) :],
                lengths_to_offsets(np.concatenate(part_counts)),
            ),
            parts,
        )

    def _remember(
        self, parts: pa.Array, tokens: pa.ListArray, frequencies: np.ndarray
    ) -> None:
        frequencies[: len(self._uses)] += self._uses
        by_frequency = np.argsort(-frequencies, kind="stable")
        cached_idx = by_frequency[
            np.cumsum(pc.binary_length(parts).to_numpy()[by_frequency])
            <= _REMEMBERED_BYTES
        ]
        self._parts, self._tokens, self._uses = (
            parts.take(cached_idx),
            tokens.take(cached_idx),
            frequencies[cached_idx],
        )


def with_token_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, excluding BOS, EOS and other added special tokens.

    Only the counts are returned from Python, and there is no shuffle. Null or empty text has 0 tokens, and
    long text is never truncated. Rows are processed independently, so duplicates are preserved and empty input
    produces empty output. Other columns are unchanged, including nulls; an existing ``n_tokens`` is replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(encoder.value.counts(texts))
        release_unused_memory()

    return docs.withColumn("n_tokens", count_tokens(text_bytes()))


def _build_json_encoder(content: bytes, glues: bool) -> Encode:
    """Build an encode function for a Hugging Face tokenizer.

    The library's per-text overhead exceeds the cost of encoding a word. If ``glues`` is set, parts are therefore
    concatenated wherever they form a safe boundary, and tokens are mapped back to their parts by offset.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def can_concatenate(left: str, right: str) -> bool:
        return (
            glues
            and right[0] == " "
            and len(right) > 1
            and left[-1] != "▁"
            and not left[-1].isspace()
        )

    def encode(parts: list[str]) -> Ragged:
        part_offsets = lengths_to_offsets(np.fromiter(map(len, parts), np.int64))
        breaks = [
            0,
            *(
                i
                for i, is_safe in enumerate(map(can_concatenate, parts, parts[1:]), 1)
                if not is_safe
            ),
            len(parts),
        ]
        concatenated = [
            "".join(parts[start:end]) for start, end in itertools.pairwise(breaks)
        ]
        ids, token_starts = [], []
        for first_part, text, encoding in zip(
            breaks,
            concatenated,
            tokenizer.encode_batch(concatenated, add_special_tokens=False),
        ):
            ids += encoding.ids
            token_starts.append(
                part_offsets[first_part]
                + np.minimum([start for start, _ in encoding.offsets], len(text) - 1)
            )
        return Ragged(
            np.array(ids, np.uint32),
            np.searchsorted(np.concatenate(token_starts), part_offsets),
        )

    return encode


def _flatten_token_ids(encoded: list[list[int]]) -> Ragged:
    lengths = np.fromiter(map(len, encoded), np.int64)
    return Ragged(
        np.fromiter(itertools.chain.from_iterable(encoded), np.uint32),
        lengths_to_offsets(lengths),
    )


def _find_safe_boundaries(text: Ragged) -> np.ndarray:
    """Return the offsets of the text boundaries and of the safe boundaries within each text.

    All non-ASCII whitespace, and the SentencePiece space marker, has a UTF-8 lead byte of C2 or
    E1 to E3. Every character with one of these lead bytes is conservatively treated as not visible.
    """
    data = np.append(np.zeros(3, np.uint8), text.values)
    follows_visible = (
        (data[2:-1] > 0x20) & (data[1:-2] != 0xC2) & (data[:-3] - 0xE1 > 0xE3 - 0xE1)
    )
    is_boundary = np.append((text.values == 0x20) & follows_visible, False)
    is_boundary[text.offsets - 1] = False
    is_boundary[text.offsets] = True
    return np.flatnonzero(is_boundary)


def _iter_text_batches(parts: pa.Array, skip_bytes: int) -> Iterator[list[str]]:
    for rows in balanced_slices(flatten_binary(parts).offsets, _CALL_BYTES):
        yield [
            part[skip_bytes:].decode(errors="replace")
            for part in parts[rows].to_numpy(zero_copy_only=False)
        ]
