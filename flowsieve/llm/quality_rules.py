"""Heuristic quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import any_of
from flowsieve.llm.corpus import bind, text_or_empty, with_struct_fields
from flowsieve.llm.stop_words import ALL_STOP_WORDS

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Every measure that a rule can bound, as the count above and the count below the fraction line.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "capital_line_share": ("n_capital_lines", "n_lines"),
}
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure``, a count or one of ``RATIOS``, lies within the bounds, both included."""

    measure: str
    low: float | None = None
    high: float | None = None

    def __post_init__(self) -> None:
        if self.measure not in {*RATIOS, *chain(*RATIOS.values())}:
            raise ValueError(f"no such measure: {self.measure}")

    def is_broken(self, counts: Column) -> Column:
        """Null, which counts as unbroken, for a ratio of nothing."""
        parts = RATIOS.get(self.measure)
        value = (
            F.try_divide(*(counts[name] for name in parts))
            if parts
            else counts[self.measure]
        )
        return any_of([value < F.lit(self.low), value > F.lit(self.high)])


DEFAULT_RULES = (
    Rule("n_words", low=MIN_WORDS, high=1_000_000),
    Rule("mean_word_length", low=2.5, high=12),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.03),
    Rule("words_per_line", low=2),
    Rule("duplicate_line_share", high=0.5),
    Rule("bullet_line_share", high=0.9),
    Rule("ellipsis_line_share", high=0.3),
    Rule("capital_line_share", high=0.5),
)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add each text's counts and verdict, replacing columns of the same names. Every row is judged by itself.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and the characters of ``SYMBOLS``.
    ``n_dup_lines`` counts lines with a word that equal an earlier line, and ``n_repeat_words`` the words inside
    five-word windows that the text has twice or more. ``base_failed`` marks texts that are too short or repetitive
    for any use, ``failed_rules`` names the measures out of bounds, and ``kept`` says that neither applies.
    A null or empty text has counts of 0 and is not kept. Work grows as n log n with the words of a text.
    """
    return with_struct_fields(
        docs,
        bind(
            _compute_text_counts(text_or_empty()),
            lambda counts: _evaluate_rules(counts, rules),
        ),
    )


def _evaluate_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    words = counts["n_words"]
    base_failed = (words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words
    )
    broken = F.array(
        *(F.when(rule.is_broken(counts), rule.measure) for rule in rules)
    ).cast("array<string>")
    return F.struct(
        *(counts[name].alias(name) for name in _BASE_COUNTS),
        base_failed.alias("base_failed"),
        (~base_failed & F.forall(broken, F.isnull)).alias("kept"),
        F.array_compact(broken).alias("failed_rules"),
    )


def _compute_text_counts(text: Column) -> Column:
    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_stop_words": F.size(F.filter(words, _is_stop_word)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
            "n_capital_lines": F.size(
                F.filter(
                    lines, lambda line: ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")
                )
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        all_words, lambda words: bind(worded_lines, lambda lines: count(words, lines))
    )


def _is_stop_word(word: Column) -> Column:
    """Listing the usual spellings spares lower-casing every word."""
    return word.isin(
        sorted(
            {
                spell(stop)
                for stop in ALL_STOP_WORDS
                for spell in (str.lower, str.title, str.upper)
            }
        )
    )


def _count_repeated_words(words: Column) -> Column:
    def covered(windows: Column) -> Column:
        placed = F.transform(
            windows, lambda key, start: F.struct(key.alias("key"), start.alias("start"))
        )
        all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_differ, 0).otherwise(
            bind(
                bind(F.sort_array(placed), _find_repeated_window_starts),
                _count_covered_words,
            )
        )

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    all_windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
        bind(all_windows, covered)
    )


def _find_repeated_window_starts(ordered: Column) -> Column:
    """The rising starts of the sorted windows that equal a neighbour."""

    def has_twin(window: Column, place: Column) -> Column:
        return any_of(
            window["key"] == F.get(ordered, place + side)["key"] for side in (-1, 1)
        )

    return F.sort_array(F.filter(ordered, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    gains = F.transform(
        starts,
        lambda start, place: F.least(
            F.get(starts, place + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)
