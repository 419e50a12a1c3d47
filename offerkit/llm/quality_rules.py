"""Quality rules whose cutoffs are chosen with a bound on wrongly rejected documents.

Each rule rejects a document whose statistic lies over a cutoff. Labelled
documents say how many good ones a cutoff would reject. A cutoff may be used in
a stratum (a language) only if an exact binomial test shows, at the given
confidence, that it rejects no more than the allowed share of that stratum's
good documents. The confidence is split over all strata and rules. Within a
rule, cutoffs are tested from the loosest on until one fails, which needs no
further correction. Of the proven cutoffs, the one that separates the labels
best is used.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerkit.llm.columns import with_value
from offerkit.session import shared_dir

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: For each rule, the statistic that it looks at.
RULES: Mapping[str, Callable[[], Column]] = {
    "symbol_share": lambda: F.col("n_symbols") / F.col("word_chars"),
    "repeated_lines": lambda: F.col("n_dup_lines") / F.col("n_words"),
    "word_length": lambda: F.col("word_chars") / F.col("n_words"),
}
#: For each rule, the cutoffs that are tested, loosest first.
CUTOFFS: Mapping[str, Sequence[float]] = {
    "symbol_share": (0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03),
    "repeated_lines": (0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05),
    "word_length": (40.0, 30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0),
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur more than once."""

    def windows(hashes: Column) -> Column:
        return F.slice(
            F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW)))),
            F.lit(1),
            F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)),
        )

    def covered(found: Column) -> Column:
        # Sorted by window, equal ones are neighbours; their places then say which words they cover.
        ordered = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        repeated = with_value(
            ordered,
            lambda s: F.filter(
                s,
                lambda x, k: x["w"].eqNullSafe(F.get(s, k - 1)["w"]) | x["w"].eqNullSafe(F.get(s, k + 1)["w"]),
            ),
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            F.sort_array(F.transform(repeated, lambda x: x["i"])),
            start,
            lambda done, i: F.struct(
                (done["n"] + F.least(F.lit(WINDOW), i - done["last"])).alias("n"), i.alias("last")
            ),
            lambda done: done["n"],
        )

    found = with_value(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return with_value(found, lambda f: F.when(F.size(F.array_distinct(f)) == F.size(f), 0).otherwise(covered(f)))


def text_statistics(text: Column) -> dict[str, Column]:
    """Columns n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text (null: no words)."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.btrim(text, F.lit(WHITE)), f"[{WHITE}]+")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    measured = with_value(
        words,
        lambda w: F.struct(
            F.when(w[0] == "", 0).otherwise(F.size(w)).alias("n_words"), _repeated_words(w).alias("n_repeat_words")
        ),
    )
    return {
        "measured": measured,
        "word_chars": F.char_length(F.regexp_replace(text, f"[{WHITE}]+", "")).cast("long"),
        "n_symbols": F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": with_value(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
    }


def measure_documents(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """The id, the stratum, a hash and the statistics of each text, and whether it fails the fixed rules."""
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum_col)), F.lit("")).alias("stratum"),
        F.xxhash64(text_col).alias("digest"),
        *(column.alias(name) for name, column in text_statistics(F.col(text_col)).items()),
    )
    words, repeated = F.col("measured.n_words").cast("long"), F.col("measured.n_repeat_words").cast("long")
    return rows.select(
        "id",
        "stratum",
        "digest",
        words.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        repeated.alias("n_repeat_words"),
        ((words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)).alias("base_failed"),
    )


def log_binomial_tail(rejected: Column, total: Column, share: float) -> Column:
    """Natural logarithm of the chance of at most so many rejected of the total, if each is with the given share.

    The terms are added one after the other as logarithms, so they neither
    vanish nor overflow, however many labelled documents there are.
    """
    odds = F.log(F.lit(share / (1 - share)))
    first = total * F.log(F.lit(1 - share))
    start = F.struct(first.alias("term"), first.alias("tail"))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] + odds + F.log((total - i + 1) / i)
        high, low = F.greatest(term, done["tail"]), F.least(term, done["tail"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("tail"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda done: done["tail"])


def choose_cutoffs(labelled: DataFrame, false_rejections: float, error: float) -> DataFrame:
    """A row for each stratum with a column for each rule: its cutoff, or null where none is proven.

    ``labelled`` has the columns of measure_documents and ``good``. All rules
    together wrongly reject at most the share ``false_rejections`` of a stratum's
    good documents; the chance that this fails anywhere is at most ``error``.
    """
    share = false_rejections / len(RULES)
    tests = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(k).alias("step"),
                    F.lit(cutoff).alias("cutoff"),
                    (value() > cutoff).alias("over"),
                )
                for rule, value in RULES.items()
                for k, cutoff in enumerate(CUTOFFS[rule])
            )
        )
    )
    counts = (
        labelled.filter(~F.col("base_failed"))
        .select("stratum", "good", tests.alias("test"))
        .select("stratum", "good", "test.*")
        .groupBy("stratum", "rule", "step", "cutoff")
        .agg(
            F.count_if("good").alias("good"),
            F.count_if(F.col("good") & F.col("over")).alias("good_over"),
            F.count_if(~F.col("good")).alias("bad"),
            F.count_if(~F.col("good") & F.col("over")).alias("bad_over"),
        )
    )
    strata = counts.agg(F.count_distinct("stratum").alias("strata"))
    # Rejecting the allowed share or more can't pass the test, and its terms need not be added.
    few = F.col("good_over") < share * F.col("good")
    tail = F.when(few, log_binomial_tail(F.col("good_over"), F.col("good"), share))
    proven = F.coalesce(tail <= F.log(F.lit(error / len(RULES)) / F.col("strata")), F.lit(False))
    so_far = Window.partitionBy("stratum", "rule").orderBy("step")
    gain = F.col("bad_over") / F.greatest("bad", F.lit(1)) - F.col("good_over") / F.greatest("good", F.lit(1))
    chosen = (
        counts.crossJoin(F.broadcast(strata))  # a single row
        .withColumn("proven", F.min(proven).over(so_far))
        .withColumn("gain", gain)
        .filter("proven AND gain > 0")
        .groupBy("stratum", "rule")
        .agg(F.max_by("cutoff", F.struct("gain", "cutoff")).alias("cutoff"))
    )
    return chosen.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    false_rejections: float = 0.05,
    error: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """Judge every whole text; ``kept`` is the verdict.

    Returns the id column, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. Documents
    with fewer than 10 words or more than a fifth of repeated words fail. The
    others are kept unless a proven cutoff of their stratum rejects them, so
    without enough labels they all stay. A null text has no words and fails.
    Documents without a stratum are one of their own. Labels other than 0 and 1
    are left out, and other columns are not read. A text counts once in a stratum,
    however many rows and labels it has, and as good if any label says so. An empty
    table gives no rows.
    """
    shared_dir(docs.sparkSession)
    measured = measure_documents(docs, id_col, text_col, stratum_col).checkpoint()
    known = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")
    )
    # The test takes its cases for independent, so each text counts once, however often it or its label is repeated.
    labelled = measured.join(known, "id").drop("id")
    distinct = labelled.groupBy(*(c for c in labelled.columns if c != "good")).agg(F.max("good").alias("good"))
    cutoffs = choose_cutoffs(distinct, false_rejections, error)
    rejected = [F.coalesce(value() > F.col(rule), F.lit(False)) for rule, value in RULES.items()]
    over = rejected[0]
    for rule in rejected[1:]:
        over = over | rule
    judged = measured.join(cutoffs, "stratum", "left")
    return judged.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~over).alias("kept"),
    )
