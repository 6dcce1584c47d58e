"""Mix documents so that each domain gets its target share of the tokens.

Domains are soft: a classifier trained on the labelled documents gives each text
a probability for every domain (clean, low quality, toxic). Every document then
gets a rate, the expected number of copies in the mixture. The rates solve a
nonnegative least-squares problem: the expected tokens of each domain, summed
over all documents, should equal its target.

The classifier is a naive Bayes model over a few discrete features: how strongly
the words of a text tell of a domain (learned from the labelled texts), its share
of symbols and its length. Every word seen in a few texts of a domain counts, so
the words of a language with few labelled texts do too. Documents with equal features have equal
probabilities and so equal rates, so the problem has one row per feature
combination, however many documents there are.

NULL and empty texts count no tokens and get the rate of their features.
Repeated ids are mixed row by row. Without labelled rows every domain is
equally likely and all rates are equal. An empty table gives no rows.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.components import _stored
from trellis.llm.text import words_of
from trellis.workspace import new_run_folder

DOMAINS = ("clean", "low", "toxic")
TARGETS = {"clean": 0.97, "low": 0.02, "toxic": 0.01}
#: Labelled documents that the classifier learns from, at most.
LEARN_DOCS = 20_000
#: A word tells of a domain if it stands in this many labelled texts there, in any language,
LEAST_TEXTS = 3
#: and is this much likelier there than elsewhere (log ratio).
LEAST_GAIN = math.log(8)
#: Weight of staying near a rate of one, against that of meeting the targets.
NEAR_ONE = 1e-8

log = logging.getLogger(__name__)


def domain_of(labels: DataFrame) -> DataFrame:
    """doc_id and domain of the labelled documents; rows with a missing label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), "clean"
    )
    return labels.select("doc_id", domain.alias("domain")).dropna().groupBy("doc_id").agg(F.max("domain").alias("domain"))


def _plain_words(text: Column) -> Column:
    """Words in small letters without closing punctuation."""
    return words_of(F.lower(F.regexp_replace(text, r"(?<![.,;:!?])[.,;:!?]++(?=\s|$)", "")))


def telling_words(labelled: DataFrame) -> dict[str, dict[str, dict[int, list[str]]]]:
    """For each domain, the words several times likelier there than elsewhere, grouped by rounded log ratio.

    `all` serves any text. A labelled text would find its own words again, so
    `inside` (texts of the domain) and `outside` (other texts) leave one text out of the counts.
    """
    words = labelled.select("domain", F.explode(F.array_distinct(_plain_words(F.col("text")))).alias("word"))
    sizes = {r.domain: r["count"] for r in labelled.groupBy("domain").count().collect()}
    counts = _stored(words.groupBy("word").agg(*[F.count_if(F.col("domain") == d).alias(d) for d in DOMAINS]), "words")
    found = {}
    for d in DOMAINS[1:]:
        more = math.log((sum(n for k, n in sizes.items() if k != d) + 1) / (sizes.get(d, 0) + 1))
        rest = sum(F.col(k) for k in DOMAINS if k != d)
        # The ratio is largest with one of the other texts left out.
        largest = F.log((F.col(d) + 0.5) / (F.greatest(rest - 1, F.lit(0)) + 0.5)) + more
        rows = counts.where((F.col(d) >= LEAST_TEXTS) & (largest > LEAST_GAIN)).select("word", F.col(d).alias("own"), rest.alias("rest")).collect()
        found[d] = {"all": {}, "inside": {}, "outside": {}}
        for r in sorted(rows):
            for case, own, others in (("all", r.own, r.rest), ("inside", r.own - 1, r.rest), ("outside", r.own, max(r.rest - 1, 0))):
                gain = math.log((own + 0.5) / (others + 0.5)) + more
                if own >= LEAST_TEXTS and gain > LEAST_GAIN:
                    found[d][case].setdefault(round(gain), []).append(r.word)
    return found


def _listed(words: list[str]) -> str:
    """Words as the values of an SQL list."""
    # Spark would put the value of a setting in place of `${name}`, even inside quotes.
    escapes = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})
    return ", ".join(f"'{w.translate(escapes)}'" for w in words)


def _evidence(groups: dict[int, list[str]]) -> Column:
    """Sum of the log ratios of the distinct telling words in `_words`, in steps of three up to six.

    Written as one SQL text, as there can be tens of thousands of words and a column object for each takes minutes.
    """
    if not groups:
        return F.lit(0)
    every = _listed([word for words in groups.values() for word in words])
    gain = " ".join(f"WHEN w IN ({_listed(words)}) THEN {g}" for g, words in groups.items())
    hits = f"array_distinct(filter(_words, w -> w IN ({every})))"
    return F.expr(f"CAST(least(ceil(aggregate({hits}, 0, (total, w) -> total + CASE {gain} ELSE 0 END) / 3), 6) AS INT)")


def features(docs: DataFrame, evidence: dict[str, Column], keep: tuple[str, ...]) -> DataFrame:
    """The `keep` columns, `tokens` (words) and the discrete features of each text."""
    read = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    split = read.select(*keep, "_text", F.size(words_of(F.col("_text"))).alias("_size"), _plain_words(F.col("_text")).alias("_words"))
    symbols = F.length("_text") - F.length(F.translate("_text", "#*$%&|<>!", ""))
    share = symbols / F.greatest(F.length("_text"), F.lit(1))
    return split.select(
        *keep,
        F.col("_size").cast("bigint").alias("tokens"),
        *[e.alias(f"like_{d}") for d, e in evidence.items()],
        F.when(share < 0.005, 0).when(share < 0.03, 1).when(share < 0.08, 2).otherwise(3).alias("symbols"),
        F.least(F.floor(F.log2(F.col("_size") + 1) / 2), F.lit(6)).cast("int").alias("length"),
    )


def _posteriors(names: list[str], learned: DataFrame) -> dict[str, Column]:
    """Naive Bayes probabilities as expressions over the feature columns."""
    rows = learned.select("domain", F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in names])).alias("f"))
    counts = {(r.domain, r.name, r.value): r.n for r in rows.groupBy("domain", "f.name", "f.value").agg(F.count("*").alias("n")).collect()}
    sizes = {d: sum(n for (k, name, _), n in counts.items() if k == d and name == names[0]) for d in DOMAINS}
    logs = {}
    for d in DOMAINS:
        score = F.lit(math.log((sizes[d] + 1) / (sum(sizes.values()) + len(DOMAINS))))
        for name in names:
            values = sorted({v for (_, n, v) in counts if n == name})
            likely = F.lit(math.log(0.5 / (sizes[d] + 1)))
            for v in values:
                likely = F.when(F.col(name) == v, math.log((counts.get((d, name, v), 0) + 0.5) / (sizes[d] + 1))).otherwise(likely)
            score = score + likely
        logs[d] = score
    return logs


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns, `tokens`, a probability `p_<domain>` per domain, and `rate`."""
    spark = docs.sparkSession
    chosen = domain_of(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_DOCS)
    # At most LEARN_DOCS ids with a short word: small enough to send to every task.
    labelled = _stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    telling = telling_words(labelled.select("domain", "text"))
    own = {d: F.when(F.col("domain") == d, _evidence(w["inside"])).otherwise(_evidence(w["outside"])) for d, w in telling.items()}
    learned = features(labelled, own, ("domain",))
    names = [c for c in learned.columns if c not in ("domain", "tokens")]
    logs = _posteriors(names, learned)

    # Read twice: for the totals of each combination and for the rates of each document.
    seen = _stored(features(docs, {d: _evidence(w["all"]) for d, w in telling.items()}, keep), "features")
    groups = seen.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    scored = groups.select("*", *[e.alias(f"l_{d}") for d, e in logs.items()])
    top = F.greatest(*[F.col(f"l_{d}") for d in DOMAINS])
    spread = sum(F.exp(F.col(f"l_{d}") - top) for d in DOMAINS)
    folder = new_run_folder(spark, "mixing")
    scored.select(*names, "tokens", *[(F.exp(F.col(f"l_{d}") - top) / spread).alias(f"p_{d}") for d in DOMAINS]).coalesce(1).write.parquet(folder)
    classes = spark.read.parquet(folder)
    rates = fit_rates(classes, targets)
    # One row per feature combination: 1,372 at most.
    return seen.join(F.broadcast(classes.drop("tokens").withColumn("rate", rates)), names).select(
        *keep, "tokens", *[f"p_{d}" for d in DOMAINS], "rate"
    )


def fit_rates(classes: DataFrame, targets: dict[str, float]) -> Column:
    """Nonnegative rates, as an expression over the probabilities, whose expected shares come closest to the targets.

    Among equally close rates, those nearest to one are taken. They have the form
    max(0, 1 + pull * p) with one pull per domain, so Newton steps on the
    pulls find them however few tokens a domain has. Targets that no rates
    reach are logged as a warning.
    """
    rows = classes.where(F.col("tokens") > 0).orderBy(*classes.columns).select("tokens", *[f"p_{d}" for d in DOMAINS]).collect()
    if not rows:
        return F.lit(1.0)
    table = np.array(rows, dtype=float)
    share, p = table[:, 0] / table[:, 0].sum(), table[:, 1:]
    wanted = np.array([targets[d] for d in DOMAINS])
    pull = _pulls(share, p, wanted)
    reached = (share * np.maximum(0, 1 + p @ pull)) @ p
    for d, got, target in zip(DOMAINS, reached, wanted):
        if abs(got - target) > 1e-4:
            log.warning("The texts cannot give the domain %s its share of %.4f; the closest mixture has %.4f", d, target, got)
    return F.greatest(F.lit(0.0), F.lit(1.0) + sum(F.lit(float(x)) * F.col(f"p_{d}") for d, x in zip(DOMAINS, pull)))


def _pulls(share: np.ndarray, p: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The minimum of a convex function whose gradient is the gap to the targets."""

    def value(pull: np.ndarray) -> float:
        return share @ np.maximum(0, 1 + p @ pull) ** 2 / 2 - pull @ wanted + NEAR_ONE * pull @ pull / 2

    pull = np.zeros(len(wanted))
    while True:
        rate = np.maximum(0, 1 + p @ pull)
        gradient = (share * rate) @ p - wanted + NEAR_ONE * pull
        if np.abs(gradient).max() < 1e-9:
            return pull
        bend = (p * (share * (rate > 0))[:, None]).T @ p + NEAR_ONE * np.eye(len(wanted))
        step, size = -np.linalg.solve(bend, gradient), 1.0
        # Every step must get lower, so the search ends: where none does is the minimum, as far as rounding allows.
        while not value(pull + size * step) < min(value(pull), value(pull) + 1e-4 * size * (gradient @ step)):
            size /= 2
            if size < 1e-12:
                return pull
        pull = pull + size * step


def remix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The documents repeated or left out by their rates, with the columns of `docs`.

    A rate of 1.3 gives one copy and, for three in ten documents (picked by a
    hash of the id and text), a second one.
    """
    whole = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    mixed = mix(whole, labels, targets, ("_row",))
    chance = F.pmod(F.xxhash64("_row.doc_id", "_row.text"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("rate") + chance).cast("int")
    return mixed.where(copies >= 1).select("_row", F.explode(F.sequence(F.lit(1), copies)).alias("_copy")).select("_row.*")
