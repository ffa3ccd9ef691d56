"""Tokenise normalised texts into SentencePiece IDs, encoding each distinct word only once."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.normalizer import SPACE_MARK
from tallyhouse.llm.ranges import expand_ranges

_CROSS_WORD_PATTERN = re.compile("[^▁]▁")
_WORD_BATCH_SIZE = 8192


class Segmenter:
    """Tokenise texts with a `processor` that does no normalisation of its own.

    BPE merges never cross a word boundary if no piece does, and with byte fallback neither do runs
    of unknown characters. Such models encode a word the same way in any context, so texts can be
    encoded word by word. All other models encode whole texts.
    """

    def __init__(self, processor: SentencePieceProcessor, merges_pairs: bool):
        ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(ids)
        is_byte = processor.is_byte(ids)
        self.by_word = (
            merges_pairs
            and any(is_byte)
            and not any(map(_CROSS_WORD_PATTERN.search, pieces))
        )
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._processor = processor
        self._widths = np.where(is_byte, 1, [len(piece.encode()) for piece in pieces])

    def __call__(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return each text's token IDs and the number of input bytes each token covers."""
        if self.by_word:
            return ((ids, self._widths[ids]) for ids in self._word_by_word(texts))
        return map(self._whole, texts)

    def _word_by_word(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        words, text_offsets = split_words(texts)
        # Arrow's default memory pool would retain this memory for the lifetime of the worker.
        dict_encoded = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool())
        ids, offsets = self._merge(dict_encoded.dictionary)
        for word_idx in np.split(dict_encoded.indices.to_numpy(), text_offsets)[1:-1]:
            yield ids[
                expand_ranges(
                    offsets[word_idx], offsets[word_idx + 1] - offsets[word_idx]
                )
            ]

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode `words` and return a flat array of token IDs with the word offsets into it."""
        ids, lengths = [np.empty(0, np.int32)], [0]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words.slice(start, _WORD_BATCH_SIZE).to_pylist()
            encoded = self._processor.encode(batch, num_threads=1)
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), np.cumsum(lengths)

    def _whole(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self._processor.encode(text), np.int32)
        if (ids != self._processor.unk_id()).all():
            return ids, self._widths[ids]
        pieces = self._processor.encode_as_pieces(text.decode())
        return ids, np.array([len(piece.encode()) for piece in pieces])


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, with leading space marks, and the text offsets into it."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    marks = np.flatnonzero(data == SPACE_MARK[0])
    marks = marks[
        (data[marks + 1] == SPACE_MARK[1]) & (data[marks + 2] == SPACE_MARK[2])
    ]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marks] = True
    is_boundary[marks + len(SPACE_MARK)] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets)
