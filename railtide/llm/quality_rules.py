"""Quality rules: thresholds on text ratios, compiled into a single projection of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.basics import evaluate_once
from railtide.llm.corpus import WORD_PATTERN, text_or_empty, split_words

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for on was with as be by this are at from have an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par au pas sur avec",
    "es": "de la que el en y a los se del las un por con no una su para es al lo",
}
REPEAT_WINDOW = 8
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_non_letters",
    "n_capital_runs",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """A check that one of ``COUNT_COLUMNS``, optionally divided by the ``per`` count, is within ``[low, high]``.

    The rule is skipped when the divisor is below ``min_evidence``, or when ``languages`` is set and the document is
    known to be in another language.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_evidence: int = 1
    languages: Sequence[str] = ()

    def is_broken(self, counts: Column, lang: Column) -> Column:
        """Return whether a text with these counts fails the rule; never null."""
        divisor = counts[self.per] if self.per else F.lit(1)
        ratio = F.try_divide(counts[self.count], divisor)
        applies = divisor >= self.min_evidence
        if self.languages:
            applies &= lang.isNull() | lang.isin(*self.languages)
        return F.coalesce(
            applies & ((ratio < F.lit(self.low)) | (ratio > F.lit(self.high))),
            F.lit(False),
        )


BASE_RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeated_words", "n_repeat_words", per="n_words", high=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", low=2, high=15),
    Rule("symbols", "n_symbols", per="n_words", high=0.25),
    Rule("non_letters", "n_non_letters", per="word_chars", high=0.5),
    Rule("capitals", "n_capital_runs", per="n_words", high=0.5),
    Rule(
        "stop_words",
        "n_stop_words",
        per="n_words",
        low=0.02,
        min_evidence=80,
        languages=tuple(STOP_WORDS),
    ),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.5, min_evidence=4),
    Rule("short_lines", "n_words", per="n_lines", low=3, min_evidence=10),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9, min_evidence=4),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3, min_evidence=4),
)


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each ``text``, the names of its ``failed_rules``, and ``kept`` (no rule failed).

    Rows are evaluated independently, so there is no shuffle, duplicates get the same result and empty input returns no
    rows. Null or empty text has counts of 0 and fails ``too_short``; long text is not truncated. Thresholds are
    inclusive. A null or missing ``lang`` skips no rules. Existing columns with the output names are overwritten, and
    all others are preserved.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed = _failed_rules(docs, rules, counts)
        count_cols = (counts[name].alias(name) for name in COUNT_COLUMNS)
        return F.struct(
            *count_cols,
            failed.alias("failed_rules"),
            (F.size(failed) == 0).alias("kept")
        )

    df = docs.drop(*COUNT_COLUMNS, "failed_rules", "kept")
    evaluated = df.select(
        F.struct("*").alias("row"),
        evaluate_once(text_counts(), evaluate_rules).alias("verdict"),
    )
    return evaluated.select("row.*", "verdict.*")


def passes_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Return a filter predicate for ``docs``, equivalent to the ``kept`` column from ``apply_rules``."""
    return evaluate_once(
        text_counts(), lambda counts: F.size(_failed_rules(docs, rules, counts)) == 0
    )


def text_counts(text: Column | str = "text") -> Column:
    """Compute the ``COUNT_COLUMNS`` as a struct. Line counts only include lines that contain a word."""
    full_text = text_or_empty(text)

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        stripped_text = parts["marks"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(stripped_text, F.lit(r"[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": evaluate_once(
                _hash_word_windows(words), _count_words_in_repeated_windows
            ),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(_stop_word_variants()))
            ),
            "n_non_letters": F.regexp_count(
                stripped_text, F.lit(r"[^\x20\x09-\x0D\p{L}\p{M}]")
            ),
            "n_capital_runs": F.regexp_count(stripped_text, F.lit(r"\p{Lu}\p{Lu}+")),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"•◦▪-*")
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    lines_with_words = F.filter(
        F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # None of the regex counts match a-z, so strip those characters once to shrink the input to all of them.
    stripped_text = F.regexp_replace(full_text, "[a-z ]+", " ")
    return evaluate_once(
        F.struct(
            split_words(text).alias("words"),
            lines_with_words.alias("lines"),
            stripped_text.alias("marks"),
        ),
        compute_counts,
    )


def _failed_rules(docs: DataFrame, rules: Sequence[Rule], counts: Column) -> Column:
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    names = (F.when(rule.is_broken(counts, lang), rule.name) for rule in rules)
    return F.array_compact(F.array(*names).cast("array<string>"))


def _stop_word_variants() -> list[str]:
    words = " ".join(STOP_WORDS.values()).split()
    return sorted({*words, *map(str.capitalize, words)})


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line)
    return (
        trimmed.endswith("...")
        | trimmed.endswith("…")
        | trimmed.endswith("...\r")
        | trimmed.endswith("…\r")
    )


def _hash_word_windows(words: Column) -> Column:
    """Hash each ``REPEAT_WINDOW``-word window to 64 bits by doubling; slicing per word would be quadratic."""

    def double_window(length: int, hashes: Column) -> Column:
        return F.zip_with(
            hashes,
            F.slice(hashes, length + 1, F.size(hashes)),
            lambda a, b: F.xxhash64(a, b),
        )

    windows = words
    for step in range(REPEAT_WINDOW.bit_length() - 1):
        windows = evaluate_once(windows, partial(double_window, 2**step))
    return F.slice(windows, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0)))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, index - 1)["hash"],
                F.get(sorted_windows, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    sorted_windows = F.sort_array(
        F.transform(
            windows,
            lambda window_hash, start: F.struct(
                window_hash.alias("hash"), start.alias("start")
            ),
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        evaluate_once(
            evaluate_once(sorted_windows, find_duplicate_starts), count_covered_words
        )
    )
