"""Joins, token files, pieces, neighbours, languages and shards against plain versions."""

import json
import os
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from trellis.llm import language, neighbours, ngram_join, pieces, sharding, token_files


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def edited_copies():
    """Texts of several lengths with up to four random edits each."""
    rnd, rows = random.Random(3), []
    for size in (3, 5, 7, 8, 9, 15, 30, 120):
        for copy in range(10):
            words = [f"w{i}" for i in range(size)]
            for _ in range(copy % 5):
                words[rnd.randrange(len(words))] = f"x{rnd.randrange(6)}"
            rows.append((len(rows), " ".join(words)))
    return rows + [(900, None), (901, ""), (902, "Hello"), (903, "hELLO\t"), (None, "Hello")]


def test_near_duplicates_equal_all_pairs(spark):
    rows = edited_copies()
    sets = {i: set(ngram_join.shingles(t).tolist()) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    docs = frame(spark, rows)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link(docs).collect()}
    assert found.pop(None) == (1, 902)
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert ngram_join.keep_one(docs).where("doc_id is not null").count() == len(set(group.values()))
    assert ngram_join.link(docs.limit(0)).count() == 0


def test_token_files_give_back_every_id(spark, tmp_path):
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1, 7] * 300, np.uint32)
    levels = token_files.pack(ids)
    assert (token_files.unpack(levels) == ids).all()
    assert [token_files.token_at(levels, i) for i in range(len(ids))] == ids.tolist()

    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    rows = [(3, "A first text,\nwith 2 lines.  "), (1, None), (2, "a<|endoftext|>b é漢"), (2, "z")]
    token_files.write_tokens(frame(spark, rows), str(tmp_path / "t"), file, 2)
    got = token_files.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    start = 0
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda x: (x[0], x[1] or ""))):
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, want)
        start += len(want)
    assert token_files.tokens_at(spark, str(tmp_path / "t"), [0]).first().token == 2


def test_latin_words_need_only_the_model():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        rules = f.read()
    letters = [chr(c) for c in range(0x180) if chr(c).isalpha()]
    words = {f"{a}{b}{end}" for a in "aZé" for b in letters for end in ("", ".", "'", ",&&")} | {"word", "Word", "WORD.'", "straße"}
    odd = {"it's", "'S", "a.'s", "J\u030c.", "a\u0301", "\u0130.", "x\u201d.", "ΑΣ", "a1b2", "no\u00a0gap", "A<|endoftext|>", "<|ENDOFTEXT|>", "<|"}

    def check(rules, words):
        plain, known = Tokenizer.from_str(rules), token_files._WordIds(rules)
        known.learn(words)
        assert {w: np.frombuffer(known[w], "<u4").tolist() for w in words} == {w: plain.encode(w, add_special_tokens=False).ids for w in words}

    check(rules, words | odd)
    # Rules that keep capitals, and an added token that can be part of a word.
    changed = json.loads(rules)
    changed["normalizer"]["normalizers"].pop()
    check(json.dumps(changed), words | odd)
    changed = json.loads(rules)
    changed["added_tokens"].append(changed["added_tokens"][0] | {"id": 49408, "content": "ord"})
    check(json.dumps(changed), words | odd)

    known, whole = token_files._WordIds(rules), []
    library = known.library
    known.library = SimpleNamespace(encode=lambda text, **options: whole.append(text) or library.encode(text, **options))
    known.learn({"Word", "other,", "été", "third,", "it's"})
    assert sorted(whole) == [",", "it's"]


def test_pieces_equal_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table, library = pieces.PieceTable.load(file), SentencePieceProcessor(model_file=file)
    rows = [(1, "  Hello  world\nfoo  "), (2, "def f(x):\n        return x\r\n"), (2, "漢字 éè 𝒳 " + "z" * 90), (3, ""), (None, None)]
    # Every letter after a line break and other marks, as some of these pairs stay in one unit.
    rows += [(4, "".join(f"{mark}{letter}equdé" for mark in "\n\t,.|7" for letter in "abcdefghijklmnopqrstuvwxyzéü漢"))]
    for r in pieces.decode(pieces.encode(frame(spark, rows), table), table).collect():
        assert r.ids == (None if r.text is None else library.encode(r.text)) and r.decoded == r.text


def test_long_texts_reach_python_in_small_batches(spark):
    setting, table = "spark.sql.execution.arrow.maxRecordsPerBatch", pieces.PieceTable(["a", "b", "ab"], [0.0, -1.0, -2.0], [True] * 3, 100, "bpe")
    before = spark.conf.get(setting)
    try:
        for given, used in (("10000", "1000"), ("0", "1000"), ("50", "50")):
            spark.conf.set(setting, given)
            pieces.encode(frame(spark, [(1, "ab")]), table)
            assert spark.conf.get(setting) == used
    finally:
        spark.conf.set(setting, before)


def test_very_long_words_are_encoded_like_the_library_does(spark):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table, library, rnd = pieces.PieceTable.load(file), SentencePieceProcessor(model_file=file), random.Random(5)
    made = lambda letters, n: "".join(rnd.choice(letters) for _ in range(n))
    texts = [made("abcdefghijklmnopqrstuvwxyz", 50_000), made("etaoinshr", 9_000), made("漢字中文é𝒳的是", 9_000), made("AbZ09+/", 9_000)]
    texts += ["=" * 20_000, "abc" * 4_000, "hahaha" * 900 + "x", "-=" * 5_000, "1234567" * 900, "x" * 304, "x" * 305, "the" * 101 + "re"]
    docs = frame(spark, list(enumerate(texts))).withColumn("ids", F.lit("own"))
    got = {r.doc_id: r for r in pieces.decode(pieces.encode(docs, table), table).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode(text) and got[i].decoded == text, i
    assert pieces.encode(docs.limit(0), table).count() == 0


def test_patterns_whose_windows_never_agree_are_merged_whole():
    scores = {"a": 0.0, "b": 0.0, "ab": 9.0, "abab": 8.0}
    table = pieces.PieceTable(list(scores), list(scores.values()), [True] * 4, 100, "bpe")
    assert pieces.stitched([["abab"] * 76, ["b", *["abab"] * 40]]) is None
    assert pieces._Speller(table).merged("ab" * 5 + "c") == ["abab", "abab", "ab", "c"]


def test_each_unit_is_held_once():
    table = pieces.PieceTable(["a", "b", "ab"], [0.0, -1.0, -2.0], [True] * 3, 100, "bpe")
    spelled = pieces._Speller(table, {"aab": b"known"})
    spelled.learn("ab a")
    spelled.learn(" ".join(["ab"] * 40))
    assert dict(spelled) == {"aab": b"known", "aba": np.array([2, 0], "<i4").tobytes()}
    assert spelled["aba"] is dict(spelled)["aba"] and len(spelled) == 2
    assert spelled["ab" * 40] == np.array([2] * 40, "<i4").tobytes()


def test_unigram_units_take_the_best_path(spark):
    scores = {"a": -1.0, "b": -1.5, "ab": -2.0, "ba": -1.2, "aba": -4.0, "bab": -2.1}
    table = pieces.PieceTable(list(scores), list(scores.values()), [True] * 6, 100, "unigram")

    def best(text):
        if not text:
            return 0.0
        return max(s + best(text[len(p):]) for p, s in scores.items() if text.startswith(p))

    units = ["a", "abab", "babab", "bbaab"]
    for r in pieces.encode_units(spark.createDataFrame([(u,) for u in units], "unit string"), table).collect():
        found = r.pieces.split(" ")
        assert "".join(found) == r.unit and abs(sum(scores[p] for p in found) - best(r.unit)) < 1e-9


def test_neighbours_reach_the_recall(spark):
    random_ = np.random.default_rng(4)
    x = random_.standard_normal((600, 16)) + 2 * random_.standard_normal((12, 16))[np.arange(600) % 12]
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 3")).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -9
        assert list(own.sort_values("rank")["rank"]) == [1, 2, 3, 4, 5]
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(600), -score))[:5].tolist()))
    assert hits >= 0.9 * 5 * 13 and found[found.query_id == 3].set_index("rank").vec_id[1] == 7
    assert neighbours.search(vectors.limit(0), vectors).count() == 0


def test_groups_of_copies_do_not_hide_the_neighbours_of_others(spark):
    random_ = np.random.default_rng(5)
    copies = np.repeat(random_.standard_normal((250, 48)), 20, axis=0) + 0.01 * random_.standard_normal((5000, 48))
    x = np.concatenate([random_.standard_normal((3000, 48)), copies])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.search(vectors, vectors.where("vec_id < 3000 and vec_id % 50 = 0")).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        score = unit @ unit[query]
        score[query] = -9
        hits += len(set(own.vec_id) & set(np.argsort(-score)[:5].tolist()))
    assert hits >= 0.95 * 5 * 60, hits


def test_languages_are_told_apart_on_unseen_texts(spark):
    words = {"en": "the house and with that this which from", "de": "das haus und mit dem nicht eine auch", "fr": "la maison et avec que dans une pour"}
    rnd = random.Random(2)
    text = lambda lang: " ".join(rnd.choice(words[lang].split()) for _ in range(60))
    made = lambda n: spark.createDataFrame([(i, text(lang), lang) for lang in words for i in range(n)], "doc_id long, text string, lang string")
    net = language.train(made(30))
    odd = spark.createDataFrame([(1, None, "und"), (2, "12 3!", "und"), (3, "", "und")], "doc_id long, text string, lang string")
    got = language.predict(made(10).unionByName(odd), net, ("lang",)).collect()
    assert len(got) == 33 and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)


def test_shards_are_even_and_follow_the_curve(spark):
    order = sharding.curve_order(3, 2)
    cells = {place: ((c >> 4) & 3, (c >> 2) & 3, c & 3) for c, place in enumerate(order)}
    assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1 for i in range(63))
    rows = [(i if i % 9 else None, "x" * (i % 40), "en" if i % 3 else None, f"s{i % 5}") for i in range(203)] + [(5, "same", "en", "s1")] * 6
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("shard", F.lit("own"))
    got = sharding.assign(docs).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(rows) and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert sharding.assign(docs.limit(0)).count() == 0
