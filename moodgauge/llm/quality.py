"""Document quality by rules, judged per document and per host.

Each document is measured once. Its failures are added up per host, each rule's failure rate is
shrunk towards the rate over all hosts with a beta prior fitted to the hosts themselves, and the
verdict on a host is joined back to its documents. A host with few documents is thereby judged
mostly by the prior, a large one by its own record. A document is kept if it passes every rule itself
and its host is accepted: a good host does not excuse junk, and a host that mostly fails is not trusted.

Defined cases: NULL or empty text has no words and fails; a NULL host is a host of its own;
repeated rows count as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.words import bind, window_hashes, words
from moodgauge.sources.scratch import stored

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_SYMBOLS_PER_WORD = 1.0
MAX_DUPLICATE_LINE_PERCENT = 50
MAX_HOST_FAILURE = 0.5
RULES = ("too_short", "repetitive", "symbols", "duplicate_lines")
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def repeated_words(word_array: Column, size: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``size`` words that occurs at least twice in the array.

    Sorting the windows' hashes puts equal ones side by side, so the cost is n log n.
    """
    def covered(positions: Column) -> Column:
        widths = F.transform(positions, lambda p, i: F.least(
            F.lit(size), F.coalesce(F.get(positions, i + 1) - p, F.lit(size))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)

    def repeated_positions(ordered: Column) -> Column:
        same_as = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        marked = F.filter(ordered, lambda x, i: same_as(x, i + 1) | ((i > 0) & same_as(x, F.greatest(i - 1, F.lit(0)))))
        return F.sort_array(F.transform(marked, lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            bind(bind(F.sort_array(pairs), repeated_positions), covered))

    return bind(F.transform(word_array, lambda w: F.xxhash64(w)), lambda h: bind(window_hashes(h, size), count))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    return bind(lines, lambda a: (F.size(a) - F.size(F.array_distinct(a))).cast("long"))


def measures(text: Column) -> Column:
    """The counts the rules use, as one struct."""
    filled = F.coalesce(text, F.lit(""))
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(filled, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(filled) - F.length(F.translate(filled, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        duplicate_lines(filled).alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(F.split(filled, "\n")).alias("n_lines")))


def rule_failures(m: Column) -> dict[str, Column]:
    """Each rule's failure for one document's measures."""
    return {
        "too_short": m["n_words"] < MIN_WORDS,
        "repetitive": 100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"],
        "symbols": m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"],
        "duplicate_lines": 100 * m["n_dup_lines"] > MAX_DUPLICATE_LINE_PERCENT * m["n_lines"],
    }


def host_verdicts(judged: DataFrame, host: str, into: str) -> DataFrame:
    """One row per host: each rule's shrunk failure rate and whether the host is accepted.

    The prior of a rule is the beta distribution with the mean of all documents and the variance
    between hosts, less what chance alone would give (method of moments).
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n"), *[F.sum(F.col(into)[r].cast("long")).alias(r) for r in RULES])
    spread = []
    for r in RULES:
        spread += [F.sum(r).alias(f"{r}_sum"), F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_squares")]
    total = hosts.agg(F.sum("n").alias("n"), F.count("*").alias("hosts"), *spread).first()
    rates = []
    for r in RULES:
        mean = (total[f"{r}_sum"] or 0) / (total["n"] or 1)
        chance = mean * (1 - mean)
        # Weighted variance between hosts, minus the part that sampling alone explains.
        between = (total[f"{r}_squares"] or 0) / (total["n"] or 1) - mean**2 - chance * total["hosts"] / (total["n"] or 1)
        strength = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
        rates.append(((F.col(r) + mean * strength) / (F.col("n") + strength)).alias(r))
    shrunk = hosts.select("host", "n", *rates)
    return shrunk.withColumn("accepted", F.greatest(*RULES) <= MAX_HOST_FAILURE)


def judge_quality(docs: DataFrame, text: str = "text", host: str = "source", into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: measures, rule failures, ``host_accepted`` and ``kept``.

    Other columns pass through; an input column named like ``into`` is replaced. The measured
    rows are written once, since both the hosts' totals and the result need them.
    """
    measured = docs.withColumn(into, measures(F.col(text)))
    failures = rule_failures(F.col(into))
    measured = measured.withColumn(into, F.struct(f"{into}.*", *[c.alias(r) for r, c in failures.items()]))
    judged = stored(measured, "quality")
    verdicts = host_verdicts(judged, host, into).select(
        F.col("host").alias("__host"), F.col("accepted").alias("__accepted"))
    joined = judged.join(verdicts, F.col(host).eqNullSafe(F.col("__host")), "left")
    base_failed = F.col(into)["too_short"] | F.col(into)["repetitive"]
    failed = base_failed | F.col(into)["symbols"] | F.col(into)["duplicate_lines"]
    return joined.withColumn(into, F.struct(
        f"{into}.*", base_failed.alias("base_failed"), F.col("__accepted").alias("host_accepted"),
        (~failed & F.col("__accepted")).alias("kept"))).drop("__host", "__accepted")
