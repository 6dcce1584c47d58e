"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

Each kind has a pattern, a check on the matched characters (value ranges, Luhn,
mod 97, digit counts) and a starting score, which rises when a word that
usually announces such data stands shortly before it. A span counts when its
score reaches `LEAST_SCORE`: well-formed addresses and numbers pass on their
own, ambiguous ones only in context. The entries of a list share its context.

Offsets are code points, end exclusive. NULL and empty texts have no spans.
Every row of the input gives one row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.text import scanned

LEAST_SCORE = 0.5
CONTEXT_GAIN = 0.4
#: Characters before a span that are searched for context words.
CONTEXT_CHARS = 48
#: What stands between the entries of a list, which share the context of the first.
LIST_GAP = r"^[\s,;/|&]*(?:(?:and|or|und|oder|et|ou|y|o)\s+)?$"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _ip_parts(match: Column) -> Column:
    part = lambda p: F.ltrim(p, F.lit("0"))
    return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 2) | ((F.length(part(p)) == 3) & (part(p) <= "255")))


def _mod97(match: Column) -> Column:
    """The account-number check: country and check digits last, letters as 10 to 35, remainder 1."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    fold = lambda rest, c: F.when(c >= "A", (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)
    return F.aggregate(F.array_remove(F.split(turned, ""), ""), F.lit(0), fold) == 1


#: Characters of an account number by country code, check digits included.
ACCOUNT_CHARS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
#: Taking only the prescribed length leaves words and numbers that follow out of the match.
ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_CHARS.items())


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


#: Repetitions are possessive and runs are entered at their start (or where the
#: last match ended), so a long run of one character class is read once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.6, "e-?mail|mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts, 0.5, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m)), 0.6, "card|visa|credit|carte|karte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), 0.5, "phone|tel|call|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{ACCOUNT})(?![A-Za-z0-9])", _mod97, 0.6, "iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.2, "ssn|social security|tax id"),
    Kind("secret", r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+", lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), 0.2,
         "token|secret|password|passwd|api.?key|access.?key"),
)
#: Kinds whose pattern, range and length rules are fixed; the others widen the search.
BASE_KINDS = ("email", "ip", "card", "phone")


def _found(kind: Kind) -> Column:
    """Matches of a kind with the text between the previous match and this one."""
    text = F.col("_text")
    pairs = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("m"), F.split(text, kind.pattern).alias("before")
    )
    present = F.instr(text, "@") > 0 if kind.name == "email" else F.col("_digit")
    return F.when(
        present,
        F.transform(
            F.filter(pairs, lambda x: x["m"].isNotNull()),
            lambda x: F.struct(
                x["m"].alias("m"),
                F.right(x["before"], F.lit(CONTEXT_CHARS)).alias("before"),
                x["before"].rlike(LIST_GAP).alias("listed"),
                (F.length(x["before"]) + F.length(x["m"])).alias("step"),
            ),
        ),
    )


def _context(kind: Kind) -> Column:
    """For each match: 2 if a context word stands before it, 1 if it only continues a list, else 0."""

    def state(hit: Column, i: Column) -> Column:
        # The text before a match reaches back over earlier matches.
        earlier = F.when(i > 0, F.get(f"_{kind.name}_tails", i - 1)).otherwise("")
        window = F.right(F.concat(earlier, hit["before"]), F.lit(CONTEXT_CHARS))
        return F.when(F.lower(window).rlike(kind.context), 2).when(hit["listed"], 1).otherwise(0)

    return F.transform(f"_{kind.name}", state)


def _confirmed(kind: Kind) -> Column:
    """Confirmed spans of a kind from its matches, their running ends and their contexts."""
    spans = F.transform(
        F.arrays_zip(F.col(f"_{kind.name}").alias("hit"), F.col(f"_{kind.name}_ends").alias("end"), F.col(f"_{kind.name}_near").alias("near")),
        lambda x: F.struct(
            F.lit(kind.name).alias("kind"),
            (x["end"] - F.length(x["hit"]["m"])).alias("start"),
            x["end"].alias("end"),
            F.when(
                kind.confirm(x["hit"]["m"]),
                F.when(x["near"] == 2, kind.score + CONTEXT_GAIN).otherwise(kind.score),
            ).otherwise(0.0).alias("score"),
        ),
    )
    return F.coalesce(
        F.filter(spans, lambda s: s["score"] >= LEAST_SCORE),
        F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"),
    )


def find_spans(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns and `spans`, an array of (kind, start, end, score) by kind, then start."""
    kept = [F.col(c) for c in keep]
    read = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn("_digit", F.col("_text").rlike("[0-9]"))
    found = read.select(*kept, *[_found(k).alias(f"_{k.name}") for k in KINDS])
    last = lambda text: F.right(text, F.lit(CONTEXT_CHARS))
    steps = found.select(
        "*",
        *[F.transform(f"_{k.name}", lambda x: x["step"]).alias(f"_{k.name}_steps") for k in KINDS],
        *[F.transform(f"_{k.name}", lambda x: last(F.concat(x["before"], x["m"]))).alias(f"_{k.name}_parts") for k in KINDS],
    )
    # Running ends, and the last characters up to each of them.
    tails = steps.select(
        "*",
        *[scanned(F.col(f"_{k.name}_steps")).alias(f"_{k.name}_ends") for k in KINDS],
        *[scanned(F.col(f"_{k.name}_parts"), lambda part, earlier: last(F.concat(earlier, part))).alias(f"_{k.name}_tails") for k in KINDS],
    )
    states = tails.select("*", *[_context(k).alias(f"_{k.name}_states") for k in KINDS])
    # A match that continues a list takes the state of the one before.
    ends = states.select(
        "*", *[scanned(F.col(f"_{k.name}_states"), lambda own, earlier: F.when(own == 1, earlier).otherwise(own)).alias(f"_{k.name}_near") for k in KINDS]
    )
    return ends.select(*kept, F.concat(*[_confirmed(k) for k in KINDS]).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, such as `<EMAIL>`.

    Overlapping spans become one placeholder, named for the one that starts
    first (the longest, if several do). `n_chars` follows the new text where
    the table has that column; NULL texts stay NULL.
    """
    whole = docs.select(F.struct("*").alias("_row"), F.col("text").alias("_searched"))
    found = find_spans(whole, "_searched", ("_row",)).select(
        "_row",
        F.sort_array(
            F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("minus_end"), s["kind"].alias("kind")))
        ).alias("_spans"),
    )
    reach = found.withColumn("_ends", F.transform("_spans", lambda s: -s["minus_end"])).withColumn(
        "_reach", scanned(F.col("_ends"), F.greatest)
    )
    # A span opens a new stretch when everything before it has ended.
    heads = reach.withColumn(
        "_heads",
        F.filter(
            F.transform(
                F.arrays_zip(F.col("_spans").alias("span"), F.array_prepend(F.col("_reach"), F.lit(0)).alias("reach")),
                lambda x: F.struct(x["span"]["start"].alias("start"), x["reach"].alias("reach"), x["span"]["kind"].alias("kind")),
            ),
            lambda x: x["start"].isNull() | (x["start"] >= x["reach"]),
        ),
    )
    # Each head is preceded by the clean text since the end of the stretch before; the last entry is the tail.
    text = F.col("_row.text")
    pieces = F.transform(
        "_heads",
        lambda x: F.concat(
            F.substring(text, x["reach"] + 1, F.coalesce(x["start"], F.length(text)) - x["reach"]),
            F.when(x["kind"].isNull(), "").otherwise(F.concat(F.lit("<"), F.upper(x["kind"]), F.lit(">"))),
        ),
    )
    clean = heads.withColumn("_clean", F.when(F.size("_spans") == 0, text).otherwise(F.array_join(pieces, "")))
    new = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast("bigint")}
    return clean.select(
        *[new[c].alias(c) if c == "text" or (c == "n_chars" and kind == "bigint") else F.col("_row").getField(c).alias(c)
          for c, kind in docs.dtypes]
    )
