"""SentencePiece encoding that maps every token to its byte offsets in the source text."""

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.documents import with_row_results, with_slice_results
from tallyhouse.llm.normalizer import Normalizer
from tallyhouse.llm.segmenter import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"

# Field numbers in the model protobuf, and its enum values for user-defined pieces and BPE.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BPE = 3, 24, 2
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_COLLAPSE_SPACES = 4
_MARK_SPACES = 5

# A normaliser spec with an empty character map and the three whitespace flags disabled. Appending
# it to a model file overrides the model's spec, so the library only performs segmentation.
_NO_NORMALIZATION_SPEC = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add each text's token `ids`, including BOS and EOS, and their `starts` and `ends` offsets.

    Token i covers bytes `starts[i]` to `ends[i]` (exclusive) of the UTF-8 text. BOS and EOS have
    empty spans. If a character is split into several tokens, the last one gets its span. Null or
    empty text produces only BOS and EOS. Rows are encoded independently, so duplicate rows and
    null document ids need no special handling. See `read_model` for `model_path`.
    """
    model = SentencePieceModel(read_model(docs.sparkSession, model_path))
    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).cast("binary")
    schema = "ids array<int>, starts array<int>, ends array<int>"
    return with_slice_results(
        docs, lambda texts: zip(*model.encode(texts)), [text], schema
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's token `ids` into a `decoded` column. A null array gives an empty string."""
    model = SentencePieceModel(read_model(df.sparkSession, model_path))
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return with_row_results(
        df, lambda ids: (model.decode(ids),), [ids], "decoded string"
    )


def read_model(spark: SparkSession, model_path: str | None = None) -> bytes:
    """Read a model from any Spark-readable path. Defaults to `DEFAULT_MODEL` in `TOKENIZER_DIR`."""
    if model_path is None:
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(model_path).first().content)


class SentencePieceModel:
    """A SentencePiece model, parsed lazily so that it is sent to executors as raw bytes."""

    def __init__(self, content: bytes):
        self._content = content

    def encode(
        self, texts: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each text's token ids and their start and end byte offsets."""
        normalizer, segmenter = self._steps
        normalized = [normalizer(text) for text in texts]
        segmented = segmenter([text for text, _ in normalized])
        for text, (_, offsets), (ids, widths) in zip(texts, normalized, segmented):
            bounds = offsets[np.append(0, np.cumsum(widths))]
            yield (
                _add_boundary_values(segmenter.begin_id, ids, segmenter.end_id),
                _add_boundary_values(0, bounds[:-1], len(text)),
                _add_boundary_values(0, bounds[1:], len(text)),
            )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token `ids` to text, skipping nulls."""
        return self._decoder.decode(ids[~np.isnan(ids)].astype(np.int32).tolist())

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _steps(self) -> tuple[Normalizer, Segmenter]:
        fields = list(_iter_protobuf_fields(self._content))
        pieces = (
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        )
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        normalizer = Normalizer(
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            protected=tuple(
                p[_PIECE_TEXT] for p in pieces if p.get(_PIECE_TYPE) == _USER_DEFINED
            ),
            add_space=bool(normalizer_spec.get(_ADD_SPACE, True)),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX, False)),
            collapse_spaces=bool(normalizer_spec.get(_COLLAPSE_SPACES, True)),
            mark_spaces=bool(normalizer_spec.get(_MARK_SPACES, True)),
        )
        processor = SentencePieceProcessor(
            model_proto=self._content + _NO_NORMALIZATION_SPEC
        )
        return normalizer, Segmenter(
            processor, merges_pairs=trainer_spec.get(_MODEL_TYPE) == _BPE
        )


def _add_boundary_values(first: int, values: np.ndarray, last: int) -> np.ndarray:
    return np.concatenate([[first], values, [last]], dtype=np.int32)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each top-level field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
