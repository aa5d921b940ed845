import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import SentencePieceProcessor

from tradewatch.llm import pieces

TEXTS = ["", None, " ", "Hello  world ", "   lead", "tail   ", "a\nb\tc\r\n", "ﬁ Ａ é é …", "日本語 🙂🙂 ퟿", "\x00 x\x00", "a▁b ▁ c",
         "<s> </s> <unk> <0x41>", " nb  sp", "x" * 3000, "word " * 4000, "don't 3.14 $$$ £5"]


def _random_texts():
    rng = random.Random(8)
    return ["".join(rng.choice("ab e  ▁\n.é日🙂\x07Ａ") for _ in range(rng.randint(1, 60))) for _ in range(400)]


def _library_spans(model, text):
    return [(p.begin, p.end) for p in model.encode(text, return_type="proto").pieces]


def test_ids_and_spans_equal_the_library(spark):
    texts = TEXTS + _random_texts()
    model = SentencePieceProcessor(model_file=pieces.default_model())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 AS ids")
    encoded = pieces.encode_pieces(docs, pieces.default_model())
    for r in encoded.collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == model.encode(text), text
        assert list(zip(r["starts"], r["ends"])) == _library_spans(model, text), text
    for r in pieces.decode_pieces(encoded.select("doc_id", "ids"), pieces.default_model()).collect():
        assert r["decoded"] == model.decode(model.encode(texts[r["doc_id"]] or ""))


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf"])
def test_character_maps_equal_the_library(rule):
    kept = {"remove_extra_whitespaces": False, "add_dummy_prefix": False, "escape_whitespaces": True}
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, **kept)
    spec = [v for n, v in pieces._fields(library.serialized_model_proto()) if n == pieces.NORMALIZER][0]
    encoder = pieces.Encoder.__new__(pieces.Encoder)
    encoder._map, encoder._dummy_prefix = pieces.CharacterMap(dict(pieces._fields(spec))[pieces.CHARACTER_MAP]), False
    for text in [t for t in TEXTS if t] + _random_texts() + ["ǅ Å Å ｶﾞ ｶ ㌔ ½ ﷺ　x"]:
        normal, source = encoder.normalize(text.encode())
        assert normal.decode() == library.normalize(text).replace(" ", pieces.MARK), text
        assert len(source) == len(normal) + 1 and (np.diff(source) >= 0).all() and source[-1] == len(text.encode())
    assert encoder.normalize("Ａ".encode())[0] in (b"A", b"a")


def test_no_documents(spark):
    assert pieces.encode_pieces(spark.createDataFrame([], "doc_id bigint, text string"), pieces.default_model()).count() == 0
