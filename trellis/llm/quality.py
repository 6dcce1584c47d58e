"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a built-in expression over the whole text, so the filter runs
inside the scan stage with no shuffle. A document is kept when each measure
lies within its bounds.

NULL, empty and blank texts have no words and are rejected by the word-count
rule. Repeated rows are judged alike. Columns of the input other than the text
are passed through by `keep_good` and ignored by `measure`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.text import words_of

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by this are from or an "
    "le la les de des du et un une que qui en dans pour pas sur avec au par est "
    "der die das und den von zu mit ist dem nicht ein eine auf für als auch im "
    "el los las del y se con una su para al lo como más por"
).split()

SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A measure must lie in [at_least, at_most]; a missing bound is open."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def passes(self) -> Column:
        held = F.lit(True)
        if self.at_least is not None:
            held = held & (F.col(self.measure) >= self.at_least)
        if self.at_most is not None:
            held = held & (F.col(self.measure) <= self.at_most)
        return held


#: The first two rules are the hard floor; the ratios catch markup, tables,
#: shouting and word lists, with room for any ordinary prose.
RULES = (
    Rule("n_words", at_least=50),
    Rule("repeat_ratio", at_most=0.5),
    Rule("mean_word_chars", at_least=2, at_most=20),
    Rule("symbol_ratio", at_most=0.08),
    Rule("stop_word_ratio", at_least=0.02),
    Rule("dup_line_ratio", at_most=0.5),
    Rule("upper_ratio", at_most=0.6),
)
FLOOR = RULES[:2]


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns and every measure the rules name, for each row of `docs`."""
    kept = [F.col(c) for c in keep]
    split = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text")).select(
        *kept, "_text", words_of(F.col("_text")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    # Hashes of all three-word windows; only texts that repeat one need the sort below.
    windows = split.select(
        "*",
        F.when(
            F.size("_words") >= 3,
            F.transform(
                F.sequence(F.lit(0), F.size("_words") - 3),
                lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
            ),
        ).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
    )
    ordered = windows.withColumn(
        "_ordered",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    # Start positions of repeated windows: equal hashes lie side by side.
    starts = ordered.withColumn(
        "_starts",
        F.sort_array(
            F.transform(
                F.filter(
                    "_ordered",
                    lambda x, k: F.get("_ordered", k + 1)["h"].eqNullSafe(x["h"])
                    | ((k > 0) & F.get("_ordered", F.greatest(k - 1, F.lit(0)))["h"].eqNullSafe(x["h"])),
                ),
                lambda x: x["i"],
            )
        ),
    )
    # Each start covers three words, less those the start before it covers too.
    covered = F.aggregate(
        F.transform(
            "_starts",
            lambda p, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), p - F.get("_starts", F.greatest(k - 1, F.lit(0))))),
        ),
        F.lit(0),
        lambda total, x: total + x,
    )
    text_chars = F.length("_text")
    counts = starts.select(
        *kept,
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        (text_chars - F.length(F.translate("_text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.size("_lines").alias("n_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        (text_chars - F.length(F.translate("_text", UPPER, ""))).alias("n_upper"),
    )
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return counts.select(
        "*",
        (F.col("n_repeat_words") / per_word).alias("repeat_ratio"),
        (F.col("word_chars") / per_word).alias("mean_word_chars"),
        (F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))).alias("symbol_ratio"),
        (F.col("n_stop_words") / per_word).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("dup_line_ratio"),
        (F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1))).alias("upper_ratio"),
    )


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds, over the columns of `measure`."""
    held = F.lit(True)
    for rule in rules:
        held = held & rule.passes()
    return held


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its measures, whether it fails the floor, whether it is kept."""
    return measure(docs).select("*", (~verdict(FLOOR)).alias("base_failed"), verdict(rules).alias("kept"))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with the columns of `docs`."""
    whole = docs.select(F.struct("*").alias("_row"), F.col("text").alias("_judged"))
    # The row mark keeps the filter above the measures; pushed below them, it would compute each one anew per rule.
    judged = measure(whole, "_judged", ("_row",)).select("_row", verdict(rules).alias("_kept"), F.monotonically_increasing_id().alias("_mark"))
    return judged.where(F.col("_kept") & (F.col("_mark") >= 0)).select("_row.*")
