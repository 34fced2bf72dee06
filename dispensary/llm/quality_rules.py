"""Learned decision lists: readable rules over text statistics, as Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.text import BLANKS

#: Words in a window; windows found twice or more mark repeated text.
WINDOW = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated(words: Column) -> Column:
    """Words that lie in a window found twice or more.

    Windows are hashed and sorted together with their positions: equal windows become
    neighbours, which takes linear memory and no comparison of all pairs.
    """
    count = F.size(words) - (WINDOW - 1)
    hashes = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    bits = F.ceil(F.log2(count + 1)).cast("int")  # that a position takes
    mask = F.expr("1L") * F.pow(F.lit(2), bits).cast("bigint") - 1

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))).cast("bigint"))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda n, s: n + s)

    def twice(hashed: Column, bits: Column, mask: Column) -> Column:
        packed = F.transform(hashed, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("bigint")))

        def places(ordered: Column) -> Column:
            place = lambda x: x.bitwiseAND(mask).cast("int")
            same = lambda x, y: (F.call_function("shiftright", x, bits) == F.call_function("shiftright", y, bits)) & (
                F.get(hashed, place(x)) == F.get(hashed, place(y))
            )
            again = F.filter(
                ordered,
                lambda x, i: F.coalesce(same(x, F.get(ordered, i + 1)), F.lit(False))
                | F.when(i > 0, same(x, F.get(ordered, i - 1))).otherwise(False),
            )
            return F.sort_array(F.transform(again, place))

        return let(let(F.sort_array(packed), places), covered)

    found = let(hashes, lambda h: let(bits, lambda b: let(mask, lambda m: twice(h, b, m))))
    return F.when(count > 1, found).otherwise(0).cast("bigint")


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every whole text: ``id_col`` and

    * ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of ``#*$%&|<>``
    * ``n_dup_lines``, lines with a word that equal an earlier line
    * ``n_repeat_words``, words in five-word windows found twice or more, the first included
    * ``n_capitals``, ``n_exclamations`` and ``n_bare``, words of symbols only

    A null or blank text has zeros.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+", -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    # The word array is computed once below the counts: several of them use it.
    return docs.select(F.col(id_col), text.alias("__text"), words.alias("__words"), lines.alias("__lines")).select(
        id_col,
        F.size("__words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("__words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("__text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
        _repeated(F.col("__words")).alias("n_repeat_words"),
        F.regexp_count("__text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.regexp_count("__text", F.lit("!")).cast("bigint").alias("n_exclamations"),
        F.size(F.filter("__words", lambda w: w.isin(*"#*$%&|<>"))).cast("bigint").alias("n_bare"),
    )


#: What rules test: one of the counts above over another, or alone.
MEASURES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "bare words": ("n_bare", "n_words"),
    "repeated words": ("n_repeat_words", "n_words"),
    "repeated lines": ("n_dup_lines", None),
    "word length": ("word_chars", "n_words"),
}


def measure(name: str) -> Column:
    """A measure as a column; 0 for texts without words."""
    count, of = MEASURES[name]
    return F.coalesce(F.try_divide(F.col(count), F.col(of) if of else F.lit(1)), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"

    def holds(self) -> Column:
        value = measure(self.measure)
        return value > self.threshold if self.above else value <= self.threshold


#: Conditions that must all hold for a text to be poor.
Rule = tuple[Condition, ...]


def _all(rule: Rule) -> Column:
    return reduce(Column.__and__, (c.holds() for c in rule), F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false at the first rule that holds, else true."""
    decided = F.when(F.lit(False), False)
    for rule in rules:
        decided = decided.when(_all(rule), False)
    return decided.otherwise(True)


def _cuts(labelled: DataFrame) -> dict[str, list[float]]:
    """Candidate thresholds: midway between neighbouring percentiles, of all texts and of the poor.

    Percentiles lie closer together at both ends, where rare faults show.
    """
    ends = [0.001, 0.002, 0.005, 0.01, 0.02, 0.03]
    steps = sorted([k / 20 for k in range(21)] + ends + [1 - x for x in ends])
    found = labelled.agg(
        *(F.percentile_approx(measure(m), steps, 10_000).alias(f"{m} all") for m in MEASURES),
        *(F.percentile_approx(F.when(F.col("poor"), measure(m)), steps, 10_000).alias(f"{m} poor") for m in MEASURES),
    ).first()
    values = {m: sorted({*(found[f"{m} all"] or ()), *(found[f"{m} poor"] or ())}) for m in MEASURES}
    return {m: [(a + b) / 2 for a, b in zip(v, v[1:])] for m, v in values.items()}


def _purity(poor: float, fine: float) -> float:
    return (poor + 1) / (poor + fine + 2)


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, purity: float = 0.95, least: int = 5
) -> list[Rule]:
    """Learn a decision list by sequential covering.

    ``labelled`` has the columns of :func:`with_statistics` and a boolean ``poor``.  Two thirds of
    its rows (by a hash of their counts) grow rules, one third prunes them.  A rule grows by the
    threshold with the largest information gain, is cut back to the conditions that are purest
    on the pruning rows, and joins the list if at least that share ``purity`` of what it covers
    is poor there.  Rows it covers are set aside before the next rule, whose candidate thresholds
    come from the rows that are left.  Each step reads one table of counts by measure and interval,
    computed over all of these rows.
    """
    grows = F.pmod(F.xxhash64("n_words", "word_chars", "n_capitals"), F.lit(3)) > 0

    def counts(rule: Rule, rules: list[Rule], cuts: dict[str, list[float]]) -> dict[str, list[list[int]]]:
        """Per measure and interval: poor and fine growing rows, poor and fine pruning rows."""
        interval = lambda m: F.size(F.filter(F.array(*map(F.lit, cuts[m])), lambda c: measure(m) > c))
        slots = F.array(*(F.struct(F.lit(m).alias("measure"), interval(m).alias("interval")) for m in MEASURES if cuts[m]))
        sums = [F.count_if(a & b) for a in (F.col("grows"), ~F.col("grows")) for b in (F.col("poor"), ~F.col("poor"))]
        rows = (
            labelled.where(verdict(rules) & _all(rule))
            .select("poor", grows.alias("grows"), F.explode(slots).alias("slot"))
            .groupBy("slot.measure", "slot.interval").agg(*sums).collect()
        )
        table = {m: [[0] * 4 for _ in range(len(c) + 1)] for m, c in cuts.items()}
        for m, k, *n in rows:
            table[m][k] = n
        return table

    rules: list[Rule] = []
    while len(rules) < max_rules and any((cuts := _cuts(labelled.where(verdict(rules)))).values()):
        rule: Rule = ()
        stages = []  # poor and fine pruning rows under each beginning of the rule
        while len(rule) < max_conditions:
            table = counts(rule, rules, cuts)
            poor, fine = (sum(n[i] for n in next(t for m, t in table.items() if cuts[m])) for i in (0, 1))
            if poor < least or (rule and not fine):
                break
            best = (0.0, 0.0, None, None)  # of equal gains, the threshold that covers less
            for m, by_interval in table.items():
                for k, cut in enumerate(cuts[m]):
                    for above in (True, False):
                        n = [sum(x) for x in zip(*(by_interval[k + 1 :] if above else by_interval[: k + 1]))]
                        if n[0] >= least:
                            gain = n[0] * (log2(_purity(n[0], n[1])) - log2(_purity(poor, fine)))
                            best = max(best, (round(gain, 9), cut if above else -cut, Condition(m, above, cut), n), key=lambda x: x[:2])
            if best[2] is None or best[0] <= 0:
                break
            rule += (best[2],)
            stages.append(best[3][2] / max(1, best[3][2] + best[3][3]))
        if not stages or max(stages) < purity:
            break
        rules.append(rule[: stages.index(max(stages)) + 1])
    return rules


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's counts with ``base_failed`` and ``kept``.

    ``labels`` has ``id_col`` and ``quality`` (0 is poor; null rows are left out).  A text fails the
    base rule with fewer than ten words or over a fifth of them repeated; other texts are judged
    by the learned list.  Without labels only the base rule counts.  Repeated rows are judged alike.
    An empty table gives no rows.
    """
    counted = with_statistics(docs, id_col, text_col).checkpoint()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    known = labels.where("quality IS NOT NULL").select(id_col, (F.col("quality") == 0).alias("poor"))
    labelled = counted.where(~failed).join(known, id_col).drop(id_col).checkpoint()
    rules = learn_rules(labelled)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))
