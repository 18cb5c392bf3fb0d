"""Phrase mining, piece encoding and spelling variants against brute force and the library, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from logsift.llm import phrases, pieces, spelling


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def phrase_rows(rows, least):
    """What `collocations` returns, counted phrase by phrase."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for part in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            found = [w for w in re.split("[ \t]+", part) if w]
            totals[lang or "und"] += len(found)
            counts.update((lang or "und", *found[i : i + k]) for k in (1, 2, 3) for i in range(len(found) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    out = []
    for (lang, *words), a in frequent.items():
        longer = [b for (other, *more), b in frequent.items() if other == lang and len(more) > len(words) and words in (more[:-1], more[1:])]
        if all(100 * b < 50 * a for b in longer):
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            out.append((lang, " ".join(words), a, left, right, totals[lang], score))
    return out


@pytest.mark.parametrize("shards", [1, 2, 5])
def test_phrases_equal_plain_counts(spark, shards):
    draws = random.Random(5)
    common = ["the", "of", "New", "York", "é", "x'y", "a b", "-"]
    texts = [" ".join(draws.choice(common) + draws.choice(["", "", "", ".", "\t", "\n"]) for _ in range(draws.randint(0, 40))) for _ in range(80)]
    rows = [(draws.choice(["en", "en", None]), t) for t in [*texts, None, "", " . \n", *["new york city hall"] * 12]]
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=6, shards=shards).collect()
    want = phrase_rows(rows, 6)
    assert {(r.lang, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got} == set(want) and len(got) == len(want) > 20
    for lang in ("en", "und"):
        own = sorted((r for r in got if r.lang == lang), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r.score, -r.a, r.phrase.encode()))


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string, phrase long")).count() == 0


def odd_texts() -> list[str]:
    draws = random.Random(3)
    parts = [*" aB▁c  \n\t.,é中ﬁ①ｱﾞ́Å\x00　​👩💻½™", "the ", "ing", "<s>", "</s>", "<0x41>"]
    return ["", " ", "▁", *("".join(draws.choice(parts) for _ in range(draws.randint(1, 40))) for _ in range(2000))]


@pytest.mark.parametrize("rule", [None, "nfkc", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("trim", [False, True])
def test_pieces_equal_the_library(model_file, rule, trim):
    with open(model_file, "rb") as file:
        proto = ModelProto.FromString(file.read())
    if rule:
        proto.normalizer_spec.CopyFrom(ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto()).normalizer_spec)
    proto.normalizer_spec.add_dummy_prefix, proto.normalizer_spec.remove_extra_whitespaces = True, trim
    model = proto.SerializeToString()
    encoder, library = pieces.PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    for text in odd_texts():
        ids, offsets = encoder.encode(text.encode())
        assert ids.tolist() == library.encode(text)
        if rule == "nmt_nfkc":  # drops characters at the start, which the library gives to the first piece
            continue
        for k, piece in enumerate(library.encode(text, return_type="proto").pieces):
            if not library.is_byte(piece.id):
                assert text.encode()[offsets[k] : offsets[k + 1]].decode() == piece.surface


def test_each_word_is_encoded_once(model_file, monkeypatch):
    with open(model_file, "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    library, seen = encoder.processor, []

    class Watched:
        def encode(self, text):
            seen.append(text)
            return library.encode(text)

    encoder.processor = Watched()
    for text in ("one river, one bridge", "bridge one river,", "one", "river, one"):
        ids, _ = encoder.encode(text.encode())
        assert ids.tolist() == library.encode(encoder.normalise(text.encode())[0])
    assert sorted("".join(seen).split(pieces.SPACE)) == ["", "bridge", "one", "river,"]
    monkeypatch.setattr(pieces, "MOST_REMEMBERED", 10)
    encoder.encode(b"sea")
    assert list(encoder.known) == ["▁sea"]


def test_texts_survive_encoding_and_decoding(spark, model_file):
    rows = [(k, text, "x") for k, text in enumerate([None, *odd_texts()[:200], "long " * 100_000])]
    encoded = pieces.encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), model_file)
    got = {r.doc_id: r for r in pieces.decode_pieces(encoded, model_file).collect()}
    for key, text, _ in rows:
        assert got[key].decoded == (text or "").replace("▁", " ") and len(got[key].offsets) == len(got[key].ids) + 1
        assert got[key].offsets[-1] == len((text or "").encode())
    assert pieces.encode_pieces(encoded.limit(0).withColumnRenamed("decoded", "text").drop("ids", "offsets"), model_file).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("list_rows", [20, 30_000])
def test_near_words_equal_brute_force(spark, list_rows):
    draws = random.Random(6)
    counts = {"".join(draws.choice("abé") for _ in range(draws.randint(1, 7))): draws.randint(1, 9) for _ in range(600)}
    counts |= {"a" * 3000: 2, "a" * 3001: 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.n_near, r.form, r.form_n) for r in spelling.near_words(words, list_rows).collect()}
    for word in counts:
        near = [w for w in counts if abs(len(w) - len(word)) < 2 and one_edit(w, word)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        assert got.get(word) == ((len(near), form, counts[form]) if near else None)


def test_variants_lead_to_their_root(spark):
    texts = ["Receive receive recieve? receeve", "receive_receive RECEIVE receeve", "été abc", None, "", "x" * 50_000]
    words = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), shortest=3, least=1)
    assert {r.word: r.n for r in words.collect()} == {"receive": 5, "recieve": 1, "receeve": 2, "été": 1, "abc": 1, "x" * 50_000: 1}
    chain = spark.createDataFrame([("abcde", 1), ("abcdx", 2), ("abcyx", 4), ("abzyx", 8), ("awzyx", 16), ("other", 3)], "word string, n long")
    got = {r.word: (r.form, r.root, r.n_near) for r in spelling.group_spelling_variants(chain).collect()}
    assert got["abcde"] == ("abcdx", "awzyx", 1) and got["awzyx"] == (None, "awzyx", 1) and got["other"] == (None, "other", 0)
    assert spelling.group_spelling_variants(chain.limit(0)).count() == 0
