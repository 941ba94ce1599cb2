"""Turning texts into token ids with a vocabulary file of the ``tokenizers`` library.

A byte-level tokenizer never merges across the start of a word. Texts are therefore cut there, each distinct
chunk is encoded once, and the ids are put together again. That gives the same ids at a fraction of the work.
"""

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from parcelcast.llm import text_batches as batches

_ENCODING_BYTES = 2**18


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer's JSON ``definition``, which travels to the executors, and whether it allows cutting texts."""

    definition: str
    encodes_words_apart: bool

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Read a vocabulary file on the machine that starts the application."""
        definition = Path(path).read_text(encoding="utf-8")
        settings = json.loads(definition)
        splitter = settings["pre_tokenizer"] or {}
        byte_level = splitter.get("type") == "ByteLevel" and splitter.get(
            "use_regex", True
        )
        unaltered = settings["normalizer"] is None and not splitter.get(
            "add_prefix_space"
        )
        return cls(
            definition,
            byte_level
            and unaltered
            and all(token["special"] for token in settings["added_tokens"]),
        )

    def encode(
        self, groups: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each group of non-null texts, all its ids in a row and each text's number of ids.

        No special token is added, and the name of one in a text is encoded as ordinary text.
        """
        chunks, first_chunks = zip(*map(self._cut, groups), strict=True)
        encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        del chunks
        ids_of_chunk = self._encode_distinct(encoded.dictionary)
        done = 0
        for first_chunk in first_chunks:
            ids = ids_of_chunk.take(encoded.indices.slice(done, first_chunk[-1]))
            done += first_chunk[-1]
            yield ids.flatten().to_numpy(), np.diff(
                ids.offsets.to_numpy()[first_chunk]
            ).astype(np.int64)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The chunks of the texts, and the number of each text's first chunk, with the total last."""
        data, offsets = batches.to_utf8_buffers(texts)
        is_border = np.zeros(len(data) + 1, bool)
        if self.encodes_words_apart:
            # Only ASCII neighbours count, because other bytes may belong to some other kind of white space.
            visible = (data > ord(" ")) & (data < 127)
            letter = (data | 32) - np.uint8(ord("a")) < 26
            space = data == ord(" ")
            stop = (data == ord(".")) | (data == ord(","))
            is_border[1:-1] = (
                visible[:-1] & (space | (data == ord("\n")))[1:]
                | letter[:-1] & stop[1:]
            )
            is_border[: len(data)][:-1] |= space[:-1] & visible[1:]
        is_border[offsets] = True
        borders = np.flatnonzero(is_border)
        return batches.from_utf8_buffers(data, borders), np.searchsorted(
            borders, offsets
        )

    def _encode_distinct(self, chunks: pa.Array) -> pa.ListArray:
        tokenizer = _load_tokenizer(self.definition)
        parts = [pa.array([], pa.list_(pa.uint32()))]
        for part in batches.iter_text_slices(chunks, _ENCODING_BYTES):
            texts = part.to_numpy(zero_copy_only=False).tolist()
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            parts.append(
                batches.split_into_lists(
                    ids, np.fromiter(map(len, encodings), np.int64)
                )
            )
        return pa.concat_arrays(parts)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    # A task owns one core, so the library must not start threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
