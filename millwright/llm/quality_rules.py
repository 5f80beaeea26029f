"""Quality rules as a ledger of failure bits, in built-in functions only.

The texts are read once, to store each document's measurements and one bit for every rule that it fails.
A policy is then just a mask over those bits, so trying another costs no pass over the texts.

Words are runs of anything but ASCII white space, and lines are the parts between line feeds that hold a word.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import any_of, alias_all, total
from millwright.llm.rows import (
    evaluate_once,
    restore_passthrough_columns,
    prefix_passthrough_columns,
    text_or_empty,
    with_struct_fields,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
BULLETS = ("-", "*", "•", "‣", "◦")
ELLIPSES = ("...", "…")
WINDOW_WORDS = 3
LOW_32_BITS_MASK = 0xFFFFFFFF

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_letters",
    "n_capitals",
)

# A rule's bit is its place here. Stored ledgers depend on it, so new rules go at the end.
RULES: dict[str, Callable[[Callable[[str], Column]], Column]] = {
    "too_few_words": lambda of: of("n_words") < 50,
    "repeated_words": lambda of: 100 * of("n_repeat_words") > 50 * of("n_words"),
    "repeated_lines": lambda of: 100 * of("n_dup_lines") > 40 * of("n_lines"),
    "many_symbols": lambda of: 100 * of("n_symbols") > 10 * of("n_words"),
    "short_words": lambda of: of("word_chars") < 3 * of("n_words"),
    "long_words": lambda of: of("word_chars") > 12 * of("n_words"),
    "few_letters": lambda of: 100 * of("n_letters") < 60 * of("word_chars"),
    "shouting": lambda of: 100 * of("n_capitals") > 50 * of("n_letters"),
    "bullet_list": lambda of: 100 * of("n_bullet_lines") > 90 * of("n_lines"),
    "teaser_lines": lambda of: 100 * of("n_ellipsis_lines") > 30 * of("n_lines"),
}
RULE_BITS = {rule: 1 << place for place, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A named, fixed choice of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Whether the policy keeps a row of a ledger."""
        return F.col("failures").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_words"))
CURRENT_POLICY = Policy("v2", tuple(RULES)[:10])
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def write_quality_audit(docs: DataFrame, path: str) -> DataFrame:
    """Store and return one row per input row: ``doc_id``, the ``MEASUREMENTS`` and the bits of its ``failures``.

    A null or empty text measures 0 throughout and fails for too few words alone. Null and repeated ids pass
    through, an empty table gives an empty ledger, and other columns are ignored. A text of n words takes
    n log n steps, however long or repetitive it is.
    """
    ledger = _evaluate_rules(docs.select("doc_id", "text")).drop("text")
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def keep_passing(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """The rows that the policy keeps, with all their columns untouched, in one pass without a shuffle."""
    judged = _evaluate_rules(docs.select(*prefix_passthrough_columns(docs), "text"))
    return judged.where(policy.keeps()).select(restore_passthrough_columns(judged))


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each rule of each policy, what would change without it. An empty ledger gives no rows.

    Beside the documents that the policy rejects, ``n_failing`` fail the rule and ``n_regained`` no other of the
    policy. ``always_with`` and ``ever_with`` have the bits of the rules that all, or any, of the failing fail.
    """
    tried = F.array(
        *(
            F.struct(
                *alias_all(
                    version=F.lit(policy.version),
                    mask=F.lit(policy.mask),
                    rule=F.lit(rule),
                    bit=F.lit(bit),
                )
            )
            for policy in policies
            for rule, bit in RULE_BITS.items()
            if rule in policy.rules
        )
    )
    failures = F.col("failures")
    count = F.col("count")
    counted = failures.bitwiseAND(F.col("mask"))
    fails = failures.bitwiseAND(F.col("bit")) != 0
    patterns = ledger.groupBy(failures).count().select(failures, count, F.inline(tried))
    return patterns.groupBy("version", "rule").agg(
        total(F.when(counted != 0, count)).alias("n_rejected"),
        total(F.when(fails, count)).alias("n_failing"),
        total(F.when(counted == F.col("bit"), count)).alias("n_regained"),
        F.bit_and(F.when(fails, failures)).alias("always_with"),
        F.bit_or(F.when(fails, failures)).alias("ever_with"),
    )


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    bits = (
        F.when(fails(F.col), RULE_BITS[rule]).otherwise(0).cast("long")
        for rule, fails in RULES.items()
    )
    measured = with_struct_fields(
        docs, _compute_metrics(text_or_empty()), METRIC_COLUMNS
    )
    return measured.withColumn(
        "failures", reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    )


def _compute_metrics(text: Column) -> Column:
    def measure(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_bullet_lines": _count_lines_with_markers(lines, F.startswith, BULLETS),
            "n_ellipsis_lines": _count_lines_with_markers(lines, F.endswith, ELLIPSES),
            "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(values[name].cast("long").alias(name) for name in METRIC_COLUMNS)
        )

    words = F.array_remove(F.split(text, f"[{WHITESPACE_CHARS}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: _trim_whitespace(line) != "")
    return evaluate_once(F.struct(*alias_all(words=words, lines=lines)), measure)


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _count_lines_with_markers(
    lines: Column, has: Callable[[Column, Column], Column], marks: Sequence[str]
) -> Column:
    return F.size(
        F.filter(
            lines, lambda line: any_of(has(F.trim(line), F.lit(mark)) for mark in marks)
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once.

    Windows are first sorted as plain integers, half hash and half position, which is fast. Only those
    whose hash repeats are then compared as text, which makes the count exact.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + place] for place in range(WINDOW_WORDS)]

    def spelled_out(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("window"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*window(start)).cast("long"), 32) + start,
    )
    suspects = _keep_duplicate_keys(hashed, lambda value: F.shiftright(value, 32))
    spelled = F.transform(
        suspects,
        lambda value: spelled_out(value.bitwiseAND(LOW_32_BITS_MASK).cast("int")),
    )
    repeated = _keep_duplicate_keys(spelled, lambda value: value["window"])
    covered = F.transform(
        repeated,
        lambda value: F.array(
            *(value["start"] + place for place in range(WINDOW_WORDS))
        ),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _keep_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their key with another. Values must sort by their key first."""

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: (key(value) == key(F.get(ordered, at - 1)))
            | (key(value) == key(F.get(ordered, at + 1))),
        )

    return evaluate_once(F.sort_array(values), repeated)
