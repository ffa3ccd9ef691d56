import hashlib
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyhouse.llm import pieces, queries
from tallyhouse.llm.normalizer import Normalizer
from tallyhouse.llm.segmenter import Segmenter, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_sentence,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    "ab  \n\tﬁＡ½éé▁ｶﾞ​　㈱𐍈<s>\x00", max_size=30
) | st.text(max_size=30)


@pytest.fixture(scope="module")
def model_file(spark):
    return pieces.read_model(spark)


@pytest.fixture(scope="module", params=["identity", "nfkc_cf", "nmt_nfkc, collapsing"])
def models(request, model_file):
    """Return our model and the reference SentencePiece processor.

    Appending a protobuf message to the serialized model overrides its fields.
    """
    rule, _, collapse_whitespace = request.param.partition(", ")
    if rule != "identity":
        model_file += SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    model_file += bytes([0x1A, 6, 0x18, 1, 0x20, bool(collapse_whitespace), 0x28, 1])
    return pieces.SentencePieceModel(model_file), SentencePieceProcessor(
        model_proto=model_file
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_ids_and_offsets_match_sentencepiece(models, texts):
    model, reference = models
    encoded = model.encode([text.encode() for text in texts])
    for text, (ids, starts, ends) in zip(texts, encoded, strict=True):
        assert ids.tolist() == reference.encode(text, add_bos=True, add_eos=True)
        assert model.decode(ids) == reference.decode(ids.tolist())
        offsets = reference.encode_as_offset_mapping(text.encode())["offsets"]
        assert ends[1:-1].tolist() == [end for _, end in offsets]
        assert starts[1:-1].tolist() == [start for start, _ in offsets]


def test_split_words_preserves_space_markers_and_text_boundaries():
    words, bounds = split_words([text.encode() for text in ("a▁▁b€▁", "", "▁c", "d")])
    assert [word.decode() for word in words.to_pylist()] == [
        "a",
        "▁▁b€",
        "▁",
        "▁c",
        "d",
    ]
    assert bounds.tolist() == [0, 3, 3, 4, 5]


def test_multiword_piece_disables_per_word_segmentation(model_file):
    piece = "▁a▁b".encode()
    extended_proto = (
        model_file + bytes([0x0A, len(piece) + 2, 0x0A, len(piece)]) + piece
    )
    reference = SentencePieceProcessor(model_proto=extended_proto)
    [(ids, starts, _)] = pieces.SentencePieceModel(extended_proto).encode([b"a b c"])
    assert reference.id_to_piece(ids.tolist()) == ["<s>", "▁a▁b", "▁c", "</s>"]
    assert starts.tolist() == [0, 0, 3, 5]
    assert Segmenter(
        SentencePieceProcessor(model_proto=model_file), merges_pairs=True
    ).by_word


def test_normalizer_uses_longest_match_for_protected_symbols():
    _, source_offsets = Normalizer(protected=(b"ab", b"abc"), add_space=False)(
        b"xabcab"
    )
    assert source_offsets.tolist() == [0, 1, 1, 1, 4, 4, 6]


def test_round_trip_preserves_edge_case_and_long_texts(spark, model_file, tmp_path):
    path = tmp_path / "copy.model"
    path.write_bytes(model_file)
    texts = [*EDGE_CASE_TEXTS, "</s> <s>", random_sentence(1, 300_000)]
    rows = collect_by_doc_id(
        pieces.decode(pieces.encode(documents(spark, texts), str(path)), str(path))
    )
    for index, text in enumerate(texts):
        row, source = rows[index], (text or "").encode()
        assert row.decoded == (text or "")
        assert (
            b"".join(source[start:end] for start, end in zip(row.starts, row.ends))
            == source
        )
    assert rows[0].ids == [1, 2]


def test_decode_ignores_null_ids(spark):
    ids_df = spark.createDataFrame([(None,), ([264, None, 287],)], "ids array<int>")
    assert [row.decoded for row in pieces.decode(ids_df).collect()] == ["", "a b"]


def test_report_digests_match_sentencepiece(spark, sample, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    report = collect_by_doc_id(queries.piece_round_trip(spark, sample))
    for doc in queries.read_table(spark, sample, "documents").collect():
        ids = reference.encode(doc.text, add_bos=True, add_eos=True)
        assert report[doc.doc_id][1:] == (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(reference.decode(ids).encode()).hexdigest(),
        )
