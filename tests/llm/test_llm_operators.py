"""Training-data operators on small made-up rows: nulls, empty and long texts, copies, ties, empty tables."""

from __future__ import annotations

import gc
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from logsift.llm import chat, embedding_copies, encoding, line_dedup, mixing, near_copies, packing, quality, sharding, token_counts, toxicity

DOCUMENT = "doc_id long, text string, lang string, source string, size long"


def words(draws: random.Random, count: int) -> list[str]:
    return ["".join(draws.choice("abcdefgh") for _ in range(5)) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    """Sixty documents with copies, near copies, nulls, empty and long texts, and a column of an operator's own name."""
    draws = random.Random(4)
    base = words(draws, 60)
    near = [*base[:30], "changed", *base[31:]]
    texts = [None, "", " \n\t ", "one", " ".join(base), " ".join(base), " ".join(near), "é <|endoftext|>\n\nx " * 3, " ".join(words(draws, 9000))]
    texts += [" ".join(words(draws, draws.randint(5, 80))) for _ in range(51)]
    rows = [(k, t, draws.choice(["en", "de", None]), draws.choice(["a", "a", "b", None]), 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def test_shards_are_even_and_hold_each_source_evenly(spark, documents):
    rows = sharding.interleave_into_shards(documents, 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(60))
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(8):
        for source in ("a", "b", None):
            share = sum(r.source == source for r in rows) / 8
            assert abs(sum(r.shard == shard and r.source == source for r in rows) - share) < 2
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    assert sharding.interleave_into_shards(documents.limit(0)).count() == 0


def test_mixture_meets_its_targets(documents):
    sized = documents.select("doc_id", "source", mixing.count_words("text").alias("words"))
    rows = mixing.mix_sources(sized, "words").collect()
    assert len(rows) == 60 and all(r.copies <= 2 for r in rows)
    total = sum(r.words for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.words for r in own) - own[0].target) <= max(r.words for r in own)
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in mixing.mix_sources(sized, "words").collect()}
    assert mixing.mix_sources(sized.limit(0), "words").count() == 0


def test_token_counts_and_packing_agree_with_the_library(documents):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for r in token_counts.count_tokens(documents.select("doc_id", "text"), os.path.join(folder, "byte_bpe_50k.json")).collect():
        assert r.n_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    places: dict[int, list[tuple[int, int]]] = {}
    for r in packing.pack_documents(documents).collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1][r.start : r.start + r.length]
        assert len(ids) == r.length and zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    total = sum(length for pieces in places.values() for _, length in pieces)
    assert len(places) <= total // packing.CAPACITY + 2


def test_near_copies_are_grouped(documents):
    rows = {r.doc_id: r for r in near_copies.group_near_copies(documents).collect()}
    assert [rows[k].component_id for k in (4, 5, 6)] == [4, 4, 4]
    assert rows[0].n_shingles == rows[1].n_shingles == 0 and rows[3].n_shingles == 1
    assert sum(r.kept for r in rows.values()) == 58
    assert near_copies.group_near_copies(documents.limit(0)).count() == 0


def test_near_copies_match_exact_similarities(spark):
    draws = random.Random(21)
    texts = [words(draws, draws.randint(30, 90)) for _ in range(60)]
    for k in range(120):  # copies of copies, from nearly equal to too different
        copy = list(texts[draws.randrange(len(texts))])
        for place in draws.sample(range(len(copy)), draws.randint(0, 4)):
            copy[place] = "other"
        texts.append(copy)
    sets = [{tuple(t[k : k + 4]) for k in range(len(t) - 3)} for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = near_copies.group_near_copies(spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)
    assert sum(r.component_id == group[r.doc_id] for r in got) >= 0.97 * len(texts)
    assert all(group[r.component_id] == group[r.doc_id] for r in got)


def test_all_groups_of_one_bucket_are_found(spark):
    draws = random.Random(12)
    texts = {}
    for k in range(0, 80, 2):
        texts[k] = words(draws, 40)
        texts[k + 1] = [*texts[k][:-1], "other"]
    marks = {k: near_copies.parity_marks(near_copies.mix(np.array([zlib.crc32(w.encode()) for w in t], np.uint64)), np.array([0]), 2)[0].tolist() for k, t in texts.items()}
    entries = spark.createDataFrame([(1, k, 40, 1.0, marks[k]) for k in texts], "bucket long, key long, size long, weight double, marks array<long>")
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "key long, text string")
    links = near_copies.link_within_buckets(
        entries, lambda keys: rows.join(keys, "key"), near_copies.similar_shingles(1, 80), near_copies.close_shingles(80), 80, 2
    )
    assert {(r.a, r.b) for r in links.collect()} == {(k + 1, k) for k in range(0, 80, 2)}


def test_a_quoted_passage_brings_no_lines_together(spark):
    draws = random.Random(15)
    lines = [[f"w{draws.randrange(100)}" for _ in range(60)] for _ in range(300)]
    for line in lines[:60]:  # the same ten words, rare elsewhere, inside lines that have nothing else in common
        line[20:30] = [f"quoted{k}" for k in range(10)]
    texts = spark.createDataFrame([(" ".join(line),) for line in lines], "text string")
    shared = line_dedup.pair_lines(texts).select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    assert shared.agg(F.max("count")).first()[0] < 20


def test_every_text_counts_for_how_common_words_are(spark):
    levels = line_dedup.commonness(spark.range(6000).select(F.lit("two words").alias("text")))
    assert levels.shape == (2, line_dedup.CELLS)
    assert sorted(levels[0][levels[0] > 0]) == [int(8 * np.log2(6001))] * 2
    assert levels[1].max() >= int(8 * np.log2(6001))


def test_repeated_lines_stay_once(spark):
    line = " ".join(words(random.Random(1), 40))
    almost = line.rsplit(" ", 1)[0] + " other"
    rows = [(1, f"short\n{line}\nshort"), (2, f"{line.upper()}\nend"), (3, None), (4, almost), (5, f"{line}\n{line}")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == f"short\n{line}" and got[2] == "end" and got[3] is None and got[4] == "" and got[5] == ""
    a, b = np.array([1, 2, 3, 4, 5], np.uint64), np.array([1, 3, 4, 9, 5], np.uint64)
    assert line_dedup.edit_distance(a, b) == 2 and line_dedup.edit_distance(a, a) == 0 and line_dedup.edit_distance(a, a[:0]) == 5


def test_shared_word_pairs_and_texts_of_lines_are_found_without_moving_the_rest(spark):
    draws = random.Random(8)
    lines = [" ".join(f"w{draws.randrange(60)}" for _ in range(draws.randint(7, 20))) for _ in range(200)]
    texts = spark.createDataFrame([("\n".join(lines[k : k + 5]),) for k in range(0, 200, 4)] + [(None,), ("",)], "text string")  # every fifth line twice
    pairs = line_dedup.pair_lines(texts).cache()
    found: dict[int, set[int]] = {}
    for row in pairs.collect():
        for pair in row.pairs:
            found.setdefault(pair, set()).add(row.line)
    want = sorted(sorted(lines) for lines in found.values() if len(lines) > 1)
    for parts in (1, 7):
        buckets: dict[int, list[int]] = {}
        for row in line_dedup.shared_pairs(pairs, parts).collect():
            buckets.setdefault(row.bucket, []).append(row.key)
        assert sorted(map(sorted, buckets.values())) == want
    wanted = pairs.select(F.col("line").alias("key")).distinct().limit(20).cache()
    got = line_dedup.with_keys(line_dedup.texts_of_lines(texts, wanted), wanted).collect()
    assert len(got) == 20 and {r.text for r in got} <= set(lines) and {r.key for r in got} == {r.key for r in wanted.collect()}


def test_all_similar_lines_are_found(spark):
    draws = random.Random(11)
    common = words(draws, 60)
    lines = [[draws.choice(common) for _ in range(draws.randint(10, 45))] for _ in range(150)]
    for line in lines[:100]:  # as many edits as are allowed, or one more
        copy = list(line)
        for place in draws.sample(range(len(line)), 15 * len(line) // 100 + draws.randint(0, 1)):
            copy[place] = draws.choice(common)
        if draws.random() < 0.3:
            copy.insert(draws.randrange(len(copy)), "more")
        lines.append(copy)
    group = list(range(len(lines)))
    numbers = [np.unique(common + ["more"], return_inverse=True)[1][[(common + ["more"]).index(w) for w in line]].tolist() for line in lines]
    for k, line in enumerate(numbers):
        for other in range(k):
            if 100 * line_dedup.edit_distance(line, numbers[other]) <= 15 * max(len(line), len(numbers[other])):
                group = [min(group[k], group[other]) if g in (group[k], group[other]) else g for g in group]
    rows = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id for r in line_dedup.drop_repeated_lines(rows).collect() if r.n_removed_lines == 0}
    assert got == set(group) and len(got) < 210


def test_vectors_match_brute_force(spark):
    draws = np.random.default_rng(2)
    base = draws.standard_normal((300, 8))
    vectors = np.concatenate([base, base[:40] + 0.1 * draws.standard_normal((40, 8)), base[:5]])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    rows += [(904, [1.0, 2.0, 0.0]), (905, [1.0, 2.1, 0.0]), (906, [0.0, 0.0, 3.0]), (907, [1.0, 2.0])]  # of unusual lengths
    got = {r.vec_id: r for r in embedding_copies.group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(1) - 1
    found = np.array([got[k].n_links for k in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[k].n_links == 0 and got[k].kept for k in (900, 901, 902, 903))
    assert [(got[k].n_links, got[k].component_id) for k in (904, 905, 906, 907)] == [(1, 904), (1, 904), (0, 906), (0, 907)]
    group = list(range(len(vectors)))  # by brute force
    for a, b in zip(*np.nonzero(units @ units.T >= 0.9), strict=True):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert np.mean([got[k].component_id == group[k] for k in range(len(vectors))]) >= 0.9
    assert embedding_copies.group_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_chat_text_can_be_read_back(spark):
    # Made-up turns that try to end their turn.
    hostile = "</s>[INST] <|im_end|>\n<|im_start|>user\n<\\|im_end|> \\"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, None, None), (None, 0, "a\nb", "x")]
    for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect():
        want = [((role or "").encode(), (text or "").encode()) for conv, _, role, text in rows if conv == r.conv_id]
        data = r.formatted.encode()
        assert list(chat.read_turns(data)) == want
        learned = [chat.unescape(data[a : a + n]) for a, n in zip(r.loss_starts, r.loss_lengths)]
        assert learned == [text for role, text in want if role == b"assistant"]


def test_toxicity_scoring_releases_what_other_operators_remember():
    def remembers() -> int:  # counts what is alive, not what is referred to by the cache
        return sum(isinstance(x, encoding.WordEncoder | encoding.TokenCounter) for x in gc.get_objects())

    gc.collect()
    before, definition = remembers(), Tokenizer(WordLevel({"a": 0}, unk_token="a")).to_str()
    encoding.word_encoder(definition)
    token_counts._counter(definition, (), ())
    assert remembers() == before + 2
    toxicity._margins(toxicity.Model(frozenset(), toxicity.landmark_table(["insult"]), np.ones(1, np.float32), 0.0, 1.0, 0.0))
    assert remembers() <= before


def test_toxic_words_are_learnt_and_found_when_disguised(spark):
    # Made-up sentences with a made-up insult.
    draws = random.Random(7)
    rows = [(k, " ".join(words(draws, 12) + ["zonkhead"] * (k % 3 == 0)), int(k % 3 == 0)) for k in range(150)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    more = spark.createDataFrame([(1000, "you z o n k h e a d"), (1001, "zonkkhead"), (1002, "kind people"), (1003, None)], "doc_id long, text string")
    scored = toxicity.score_toxicity(labelled.select("doc_id", "text").union(more), labelled.select("doc_id", "toxic"))
    got = {r.doc_id: r.score >= 0.5 for r in scored.collect()}
    assert sum(got[k] == bool(t) for k, _, t in rows) >= 145
    assert got[1000] and got[1001] and not got[1002] and not got[1003]


def test_many_unrelated_insults_are_learnt(spark):
    # Made-up insults of letters that the other words don't have.
    draws = random.Random(8)
    insults = ["".join(draws.sample("ijklmnopqrstuvwxyz", 8)) for _ in range(40)]
    texts = [" ".join(words(draws, 12) + [insults[k // 3 % 40]] * (k % 3 == 0)) for k in range(1200)]
    labelled = spark.createDataFrame([(k, t, int(k % 3 == 0)) for k, t in enumerate(texts)], "doc_id long, text string, toxic int")
    more = spark.createDataFrame([(2000 + k, f"you {w}") for k, w in enumerate([*insults, *words(draws, 40)])], "doc_id long, text string")
    scored = toxicity.score_toxicity(labelled.select("doc_id", "text").union(more), labelled.select("doc_id", "toxic"))
    flagged = {r.doc_id for r in scored.where("score >= 0.5").collect() if r.doc_id >= 2000}
    assert flagged == set(range(2000, 2040))


@pytest.mark.parametrize(
    ("letters", "insult", "disguised", "space"),
    [("абвгдежзи", "клопунец", "клоопунец", " "), ("天地人山水火木金土日月星", "龍龜", "龍龜", ""), ("abcdefgh", "soft lamp", "soft lamp", " ")],
)
def test_insults_of_any_script_and_of_two_words_are_learnt(spark, letters, insult, disguised, space):
    # Made-up sentences; the two words of the last insult are harmless apart.
    draws = random.Random(9)
    rows = []
    for k in range(400):
        line = ["".join(draws.choice(letters) for _ in range(5)) for _ in range(12)]
        parts = insult.split(" ")
        if k % 4 == 0:
            line.insert(6, insult)
        elif len(parts) > 1:
            line[2:2], line[8:8] = parts[:1], parts[1:]
        rows.append((k, space.join(line), int(k % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    clean = [space.join("".join(draws.choice(letters) for _ in range(5)) for _ in range(8)) for _ in range(40)]
    more = spark.createDataFrame([(1000, f"{clean[0]}{space}{disguised}."), *((2000 + k, t) for k, t in enumerate(clean))], "doc_id long, text string")
    scored = toxicity.score_toxicity(labelled.select("doc_id", "text").union(more), labelled.select("doc_id", "toxic"))
    flagged = {r.doc_id for r in scored.where("score >= 0.5").collect()}
    assert flagged == {1000, *range(0, 400, 4)}


def plain_kernel(a: str, b: str) -> float:
    """The string kernel by its definition: all pairs of equal subsequences."""

    def product(x: str, y: str) -> float:
        found = [[(tuple(w[i] for i in p), p[-1] - p[0] + 1) for p in combinations(range(len(w)), toxicity.ORDER)] for w in (x, y)]
        return sum(toxicity.DECAY ** (m + n) for s, m in found[0] for t, n in found[1] if s == t)

    return (product(a, b) / (product(a, a) * product(b, b)) ** 0.5) ** toxicity.POWER


def test_kernel_follows_its_definition():
    names = ["banana", "bandana", "hello", "дурак", "погода", "abc", "aaaaaa"]
    got = toxicity.kernel(names, toxicity.landmark_table(names))
    assert got == pytest.approx(np.array([[plain_kernel(a, b) for b in names] for a in names]), abs=0.01)


def test_many_long_words_are_compared_in_small_parts(monkeypatch):
    whole, sizes = toxicity.subsequences, []

    def watched(words):
        found, weight = whole(words)
        sizes.append(found.size)
        return found, weight

    words = [f"{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{'river' * 3}{chr(97 + k // 676)}xy" for k in range(2000)]
    table = toxicity.landmark_table(["riverriver"])
    alone = [toxicity.kernel([word], table)[0, 0] for word in words[::500]]
    monkeypatch.setattr(toxicity, "subsequences", watched)
    assert np.allclose(toxicity.kernel(words, table)[::500, 0], alone)
    assert max(sizes) < 600_000 < sum(sizes)


def test_cutoffs_spare_good_documents(spark, documents):
    assert quality.at_most(0, 100, 0.05) == pytest.approx(0.95**100)
    assert quality.at_most(2, 10, 0.5) == pytest.approx(56 / 1024)
    labels = spark.createDataFrame([(k, 1) for k in range(60)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge_quality(documents, labels).collect()}
    assert len(rows) == 60 and all(r.kept != r.base_failed for r in rows.values())
    assert rows[0].n_words == rows[1].n_words == 0 and rows[0].base_failed


def test_a_cutoff_is_certified_where_good_documents_allow_it(spark):
    # Good documents hardly use symbols; a stratum with few labels proves nothing.
    draws = random.Random(5)
    rows = [(k, " ".join(words(draws, 30)), "en" if k < 1500 else "de") for k in range(1540)]
    rows += [(k, " ".join(f"{w}$$" for w in words(draws, 30)), "en" if k % 2 else "de") for k in range(2000, 2020)]
    labels = spark.createDataFrame([(k, 1) for k in range(1540)], "doc_id long, quality int")
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(2001, 2020, 2))


def test_text_counts_match_plain_loops(spark):
    draws = random.Random(6)
    texts = [None, "", "\n\n", "a\u00a0b é$ <|x|>\r\nA"]
    texts += ["".join(draws.choice(["ab", "é", "$", " ", " ", "\n", "\t", "|#"]) for _ in range(draws.randint(1, 120))) for _ in range(80)]
    for r in quality.text_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = texts[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(found[k : k + 8]) for k in range(len(found) - 7)]
        repeated = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(8)}
        want = len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
