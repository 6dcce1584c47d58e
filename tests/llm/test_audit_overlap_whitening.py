"""The filter audit, benchmark overlap and whitening against plain versions, on made-up rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from trellis.llm import decontaminate, filter_audit, jobs, whitening


@pytest.fixture
def table_folder(spark, tmp_path):
    """Writes tables to a folder and returns its path."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def made_texts():
    rnd, texts = random.Random(6), [None, "", " \n", "A" * 30_000, "WORD " * 200, "x # y"]
    for _ in range(60):
        n = rnd.choice((5, 99, 100, 130))
        text = " ".join(rnd.choice(("Up", "é𝒳", "w")) + str(rnd.randrange(rnd.choice((30, 5000)))) for _ in range(n))
        texts.append(text + rnd.choice(("", " &", "\x0b")))
    return texts + texts[:12]


def test_filter_audit_equals_a_run_of_every_order(spark, table_folder):
    rnd = random.Random(7)
    rows = [(i if i % 11 else None, t, rnd.choice(("en", "de", None))) for i, t in enumerate(made_texts())]
    rows += [rows[8], (rows[9][0], rows[9][1], "de")]
    labels = [(i, rnd.choice((0, 1, None)), rnd.choice((0, 1))) for i in range(50)] + [(3, 1, 0), (None, 1, 1)]
    folder = table_folder(
        documents=spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "lang as part"),
        labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )

    def fails(doc_id, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copied = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        return {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": copied,
        }

    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    want = {}
    for part in ("", "en", "de"):
        own = [(i, fails(i, t)) for i, t, lang in rows if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                removed = [x for x in left if x[1][f]]
                gone = len([x for x in own if x[1][f]]) - len(removed)
                left = [x for x in left if not x[1][f]]
                alone = len([x for x in own if x[1][f] and sum(x[1].values()) == 1])
                removed_by[f] += len(removed)
                want[part, order, step] = [len(left), len(removed), gone, alone, len([i for i, _ in removed if i in good]), len([i for i, _ in removed if i in toxic]), f]
        for (p, *_), values in want.items():
            if p == part:
                values[-1] = removed_by[values[-1]]
    got = jobs.filter_interactions(spark, folder)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == want
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert filter_audit.audit(filter_audit.judge(docs), spark.read.parquet(f"{folder}/labels.parquet")).count() == 0


def test_packed_fields_hold_very_large_counts():
    kept = filter_audit.outcomes()["kept"][0]
    n = 2**62
    assert np.frombuffer((n * kept + (n - 1) * kept).to_bytes(4800, "little"), "<i8").tolist() == [2 * n - 1] * 600


def overlap_by_windows(text, items):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    words, hit, found = cut(text), set(), set()
    for item_id, item in items:
        own = cut(item)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows and i + size <= len(words):
                hit |= set(range(i, i + size))
                found.add(item_id)
    return len(words), len(hit), found


def test_benchmark_overlap_equals_a_search_for_every_window(spark, table_folder):
    rnd = random.Random(8)
    word = lambda: rnd.choice(("Alpha", "beta", "É1", "x2", "ü", "zeta", "Eta", "77"))
    items = [(i, " ".join(word() for _ in range(rnd.choice((9, 10, 11, 25, 60))))) for i in range(30)]
    items += [(100, "a a a a a a a a a a a a a"), (101, "so few words"), (102, "Two, words!"), (103, None), (104, "--"), (7, "a second text of the same item with more than ten words in it"), (105, items[3][1])]
    docs = [None, "", "a " * 300, "We have so few words here", "two-words", "x" * 40_000, items[3][1], items[3][1][:-1]]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rnd.randrange(20)))]
        for _ in range(rnd.randrange(4)):
            own = rnd.choice(items[:30])[1].split()
            start = rnd.randrange(len(own))
            parts += [", ".join(own[start : start + rnd.choice((9, 10, 11, 30))]).upper().replace("É", "É"), " ".join(word() for _ in range(rnd.randrange(5)))]
        docs.append("\n".join(parts))
    rows = list(enumerate(docs)) + [(3, docs[6]), (None, docs[6])]
    folder = table_folder(
        documents=spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text as items"),
        benchmark=spark.createDataFrame(items, "item_id long, text string"),
    )
    want = []
    for doc_id, text in rows:
        n, hit, found = overlap_by_windows(text, items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        want.append((doc_id, n, hit, len(found), digest, hit > 0))
    got = [tuple(r) for r in jobs.benchmark_overlap(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and sum(w[-1] for w in want) > 20
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    assert decontaminate.find(documents.limit(0), benchmark).count() == 0
    assert decontaminate.find(documents, benchmark.limit(0)).where("size(spans) > 0 or size(items) > 0").count() == 0


def test_spans_of_hits_are_joined(spark):
    docs = spark.createDataFrame([(1, "x " + " ".join(f"w{i}" for i in range(30)) + " y")], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(30)))], "item_id long, text string")
    assert [(s.start, s.end) for s in decontaminate.find(docs, items).first().spans] == [(1, 31)]


def test_whitening_equals_an_eigendecomposition(spark, table_folder):
    random_ = np.random.default_rng(9)
    x = (random_.standard_normal((700, 12)) * np.exp(random_.standard_normal(12)) @ random_.standard_normal((12, 12)) / 10).astype(np.float32).astype(float)
    x[5] = x[4]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [float("nan")] * 12), (902, [None] + [1.0] * 11), (903, [float("inf")] * 12), (904, [1.0]), (905, [])]
    vectors = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<double>").selectExpr("*", "vec_id as n").repartition(40)
    got = jobs.whitened_embeddings(spark, table_folder(embeddings=vectors)).toPandas()
    q = np.floor(1024 * np.concatenate([x, x[:3]])).astype(int) + 100000
    n, sums = len(q), q.sum(axis=0)
    centred = q - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n and (got.n == n).all() and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    for k in range(1, 9):
        own = got[got.component == k].sort_values("vec_id")
        z = np.sort_complex(centred @ basis[:, -k] / np.sqrt(values[-k]))
        mine = own.drop_duplicates("vec_id").whitened.to_numpy()
        z = centred[:700] @ basis[:, -k] / np.sqrt(values[-k])
        assert min(abs(mine - z).max(), abs(mine + z).max()) < 1e-8
        assert abs(own.explained.iloc[0] / (values[-k] / values.sum()) - 1) < 1e-12
        assert own.drop_duplicates("vec_id").deviation.tolist() == ((n * q[:700] - sums) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance_gives_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 5, [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


@pytest.mark.parametrize(
    "matrix, rank", [(np.diag([3.0, 3, 3, 2, 2, 1, 0]), 6), (np.ones((5, 4)), 1), (np.diag([1e8, 1.0, 1e-3]), 3), (np.eye(1), 1), (np.tri(9), 9)]
)
def test_directions_of_repeated_and_missing_values(matrix, rank):
    values, found = whitening.directions(matrix, 8)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == min(rank, 8)
    assert np.allclose(values, want[: len(values)], rtol=1e-12)
    assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-13) and np.allclose(matrix.T @ matrix @ found, found * values, atol=1e-12 * want[0])
