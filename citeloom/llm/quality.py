"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from citeloom.llm.frames import WORD_PATTERN, doc_id, let, sanitize_text


class QualityRule(NamedTuple):
    """A measure must lie within inclusive bounds, in every text of at least `from_words` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# Ratios of a few words or lines say little, so the rules on them skip the shortest texts.
RULES = (
    QualityRule("n_words", least=10),
    QualityRule("repeat_word_ratio", most=0.2),
    QualityRule("stutter_ratio", most=0.4),
    QualityRule("mean_word_length", least=2, most=15),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("upper_case_ratio", most=0.5),
    QualityRule("stop_word_ratio", least=0.04, from_words=50),
    QualityRule("dup_line_ratio", most=0.5, from_words=50),
    QualityRule("words_per_line", least=2, from_words=50),
)

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it not of on that the this to was with
    au avec ce dans de des du en est et il la le les par pas pour que qui sur un une
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    al como con del el es las lo los no para por se su una y
    """.split())

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA_COUNTS = ("n_lines", "n_stop_words", "n_stutters", "n_upper_case")

RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "upper_case_ratio": ("n_upper_case", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

_WINDOW = 5


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Each row's `doc_id`, counts, ratios, `failed_rules` and whether it is `kept`.

    Words are runs without ASCII white space, and `word_chars` counts their code points. Symbols
    are `#*$%&|<>`. Only lines with a word count; a duplicate equals an earlier line. Repeat words
    lie in a run of five words that occurs twice or more in the text. A stutter equals the word
    before it.

    A null text is empty: its counts are 0, and its ratios are null and break no rule. Texts of any
    length are judged whole. Every row is judged alone, also if it repeats or has no id.
    Other columns are ignored, and an empty table gives no rows.
    """
    # As a generator's output the verdict is computed once, whatever is later done with its fields.
    return docs.select(
        doc_id(), inline(array(build_quality_expression(rules, stop_words)))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    return docs.filter(build_quality_expression(rules, stop_words)["kept"])


def build_quality_expression(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """The rules as one expression over the column `text`."""
    if unknown := {rule.measure for rule in rules} - {*COUNTS, *_EXTRA_COUNTS, *RATIOS}:
        raise ValueError(f"Unknown measures: {', '.join(sorted(unknown))}")

    def judge(counts: Column) -> Column:
        measures = {
            name: counts[name].cast("bigint") for name in COUNTS + _EXTRA_COUNTS
        }
        for name, (part, whole) in RATIOS.items():
            measures[name] = try_divide(measures[part], measures[whole])
        broken = (when(_violates_rule(rule, measures), rule.measure) for rule in rules)
        failed = array_compact(array(*broken).cast("array<string>"))
        return _struct(**measures, failed_rules=failed, kept=size(failed) == 0)

    return let(let(sanitize_text(), lambda text: _counts(text, stop_words)), judge)


def _violates_rule(rule: QualityRule, measures: dict[str, Column]) -> Column:
    value = measures[rule.measure]
    return ((value < rule.least) | (value > rule.most)) & (
        measures["n_words"] >= rule.from_words
    )


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def matches(pattern: str) -> Column:
        return regexp_extract_all(text, lit(pattern), 0)

    def count(words: Column, lines: Column) -> Column:
        return _struct(
            n_words=size(words),
            word_chars=length(array_join(words, "")),
            n_symbols=length(array_join(matches("[#*$%&|<>]+"), "")),
            n_upper_case=length(array_join(matches(r"\p{Lu}+"), "")),
            n_stop_words=size(F.filter(words, lambda word: word.isin(spellings))),
            n_stutters=size(
                F.filter(words, lambda word, at: word == get(words, at - 1))
            ),
            n_repeat_words=_count_repeated_words(words),
            n_lines=size(lines),
            n_dup_lines=size(lines) - size(array_distinct(lines)),
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        matches(WORD_PATTERN),
        lambda words: let(worded_lines, lambda lines: count(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, mark those that equal a neighbour, and count the words that they cover."""

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW)]

    def spelled(start: Column) -> Column:
        return _struct(words=concat_ws(" ", *window(start)), start=start)

    def repeated(windows: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            return one["words"].isin(
                *(get(windows, place + side)["words"] for side in (-1, 1))
            )

        return sort_array(F.filter(windows, has_twin)["start"])

    def covered(marked: Column) -> Column:
        def until_next(start: Column, place: Column) -> Column:
            return F.least(get(marked, place + 1) - start, lit(_WINDOW))

        return aggregate(transform(marked, until_next), lit(0), lambda a, b: a + b)

    n_windows = size(words) - (_WINDOW - 1)
    starts = sequence(lit(0), n_windows - 1)
    hashes = transform(starts, lambda start: xxhash64(*window(start)))
    # Windows with distinct hashes are distinct, which spares most texts the sort.
    return when(
        (n_windows < 2) | (size(array_distinct(hashes)) == n_windows), 0
    ).otherwise(let(let(sort_array(transform(starts, spelled)), repeated), covered))


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
