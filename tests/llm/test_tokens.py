"""Token ids against the whole-text tokenizer; token files and packing as exact round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clientela.llm import packing as P
from clientela.llm import token_files as W
from clientela.llm.tokens import text_encoder, tokenizer_path

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"


def plain_ids(name, text):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE, WORD])
def test_ids_match_the_whole_text(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c", " ", "　", "word", "Words,", "can't", "IT'S",
             "42", "ÄÖ", "é", "́", "ΣΑΣ", "😀", "!?", "...", "a.b", "<|endoftext|>", "</w>", "_", "'", "ß",
             "<|startoftext|>", "<|endof"]
    rng = random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choice(parts) + " " * (rng.random() < 0.4) for _ in range(rng.randrange(12)))
        got = np.frombuffer(text_encoder(tokenizer_path(name))(text), "<u4").tolist()
        assert got == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name, end", [(BYTE, 50256), (WORD, 49407)])
def test_added_tokens_keep_their_id(name, end):
    encode = text_encoder(tokenizer_path(name))
    ids = np.frombuffer(encode("see <|endoftext|> here"), "<u4").tolist()
    assert ids.count(end) == 1 and len(ids) <= 4
    assert end not in np.frombuffer(encode("see <|endoftext| > here"), "<u4")


def test_wavelet_matrix_answers():
    rng = np.random.default_rng(1)
    for size, top in ((0, 1), (1, 1), (3000, 70_000), (5000, 9)):
        values = rng.integers(0, top, size)
        matrix = W.WaveletMatrix.build(values)
        assert matrix.values().tolist() == values.tolist()
        for place in range(0, size, 97):
            value = int(values[place])
            assert matrix[place] == value
            assert matrix.count(value, place) == int((values[:place] == value).sum())
            assert matrix.find(value, matrix.count(value, place)) == place
        assert matrix.count(1 << 20) == 0 and matrix.find(0, size) == -1


def test_a_question_unpacks_few_blocks(tmp_path):
    tokens = np.random.default_rng(3).integers(0, 50_000, 400_000).astype("<u4")
    tokens[5::1000] = 7
    path = str(tmp_path / "a" / "some.tokens")
    W.save_tokens(path, tokens, [4, None], [399_999, 1])
    matrix, doc_ids, lengths = W.load_tokens(path)
    unpacked, block = set(), matrix.block
    matrix.block = lambda plane, number: unpacked.add((plane, number)) or block(plane, number)
    assert matrix[123_456] == tokens[123_456] and len(unpacked) == len(matrix.zeros) == 16
    assert (matrix.before.shape[1] - 1) * 16 > 100
    assert matrix.count(7) == (tokens == 7).sum() and matrix.find(7, 250) == np.flatnonzero(tokens == 7)[250]
    assert len(unpacked) < 80
    assert (doc_ids, lengths.tolist()) == ([4, None], [399_999, 1])
    assert (W.load_tokens(path, whole=True)[0].values() == tokens).all()


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    rows = [(9, "The last, of them.", 1), (3, None, 2), (5, "", 3), (4, "two  spaces\n here", 4), (4, "again", 5),
            (None, "no id", 6), (6, "one<|endoftext|>two", 6), (-7, "long text " * 40_000, 7)]
    rows += [(k, "some words of text " * (k % 90), k) for k in range(100, 300)]
    folder = str(tmp_path_factory.mktemp("tokens"))
    table = spark.createDataFrame(rows, "doc_id long, text string, start int")
    table.write.parquet(f"{folder}/a/documents.parquet")
    table.limit(0).write.parquet(f"{folder}/b/documents.parquet")
    return folder, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))


def test_token_files_round_trip(spark, odd_docs):
    folder, rows = odd_docs
    got = W.tokenized_documents(spark, f"{folder}/a").orderBy("start").collect()
    start = 0
    for row, (doc_id, text, _) in zip(got, rows, strict=True):
        ids = plain_ids(BYTE, text) + b"\2\0\0\0"
        assert tuple(row) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert W.tokenized_documents(spark, f"{folder}/b").count() == 0


def test_packing_is_gapless_and_unpadded(spark, odd_docs):
    folder, rows = odd_docs
    docs = spark.read.parquet(f"{folder}/a/documents.parquet")
    pieces = P.pack_documents(docs, tokenizer_path(WORD), buffer_tokens=30_000).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length > 0
    for own in sequences.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end == own[0].window <= 4096 and end & (end - 1) == 0
    texts = defaultdict(list)
    for p in pieces:
        texts[p.doc_id, p.doc_tokens].append((p.start, p.ids))
    joined = Counter((k[0], b"".join(ids for _, ids in sorted(v))) for k, v in texts.items())
    assert joined == Counter((d, plain_ids(WORD, t) + b"\2\0\0\0") for d, t, _ in rows)
    report = P.packed_documents(spark, f"{folder}/a")
    assert report.groupBy().sum("length").first()[0] == sum(p.length for p in pieces)
    assert P.packed_documents(spark, f"{folder}/b").count() == 0


def test_steps_are_balanced():
    rng = random.Random(2)
    lengths = [int(rng.paretovariate(0.8) * 60) for _ in range(4000)]
    pieces, windows = P.pack_lengths(lengths)
    assert sum(n for _, _, n, _, _ in pieces) == sum(lengths) == sum(windows)
    tokens = Counter()
    for size, step in zip(windows, P.deal_steps(windows)):
        tokens[step] += size
    assert max(tokens.values()) - min(tokens.values()) <= 2 * 4096
