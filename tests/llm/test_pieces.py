"""SentencePiece ids by matching against the library's own encoding."""

import hashlib
import random

import pytest

from clientela.llm import pieces as P
from clientela.llm.tokens import tokenizer_path

MODEL = "piece_bpe_32k.model"


def test_ids_match_the_library():
    encode, rng = P.PieceEncoder(tokenizer_path(MODEL)), random.Random(4)
    parts = ["  ", " ", "\n", "a", "aa", "aaa", "the", "ing", "é", "漢字", "日本語", "😀", "▁", "<s>", "</s>", "<0x41>",
             "23", "\x00", "\t", "can't", "Ä", "́", "한국", "....", "____", "http://", " " * 20, "qzxj", ",b", "word."]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert encode(text) == encode.model.encode(text), repr(text)
    for text in ("a" * 5000, "ab" * 3000 + "漢", "the" * 2000):
        assert encode(text) == encode.model.encode(text)


def test_memory_stays_bounded(monkeypatch):
    monkeypatch.setattr(P, "MAX_WORDS", 5)
    monkeypatch.setattr(P, "MAX_PAIRS", 5)
    encode = P.PieceEncoder(tokenizer_path(MODEL))
    text = "one two three four five six seven eight one two nine ten one " * 3
    assert encode(text) == encode.model.encode(text)
    assert len(encode.words) <= 5 and len(encode.pairs) <= 5


def test_words_are_cut_only_where_no_piece_crosses():
    assert P._word_pattern(["▁a", "b."]).findall("▁ab,c.d▁▁e") == ["▁ab", ",", "c.d", "▁▁e"]
    with pytest.raises(ValueError):
        P._word_pattern(["a▁"])


def test_report_and_round_trip_of_odd_rows(spark):
    model = tokenizer_path(MODEL)
    rows = [(1, None, 0), (2, "", 0), (3, "  two  spaces\n", 0), (3, "  two  spaces\n", 0), (None, "naïve 漢字 😀", 0),
            (5, "very long " * 60_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    library = P.piece_encoder(model).model
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_eos=True)
        want.append((doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    got = [tuple(r) for r in P.encoding_report(docs, model).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert P.encoding_report(docs.limit(0), model).count() == 0
    back = docs.select("text", P.decode_pieces(P.encode_pieces("text", model), model).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in back)
