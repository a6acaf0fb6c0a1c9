"""Brute-force reference implementations of the text operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, takewhile
from operator import eq

from tokenizers import Tokenizer

from citeloom.llm.tokenizing import tokenizer_file

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence: list, width: int) -> list[tuple]:
    return [tuple(sequence[i : i + width]) for i in range(len(sequence) - width + 1)]


def common_prefix_length(left: list, right: list) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def quality_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams := sliding_windows(tokens, 5))
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def contamination(texts: list, items: list[tuple]) -> list[tuple]:
    """Return each text's word count, matched word count and matching benchmark item ids."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in sliding_windows(
            tokenize(text), min(13, len(tokenize(text))) or 1
        ):
            ids_by_window[window].add("" if item_id is None else str(item_id))
    results, widths = [], set(map(len, ids_by_window))
    for tokens in map(tokenize, texts):
        matched_positions, item_ids = set(), set()
        for width in widths:
            for start, window in enumerate(sliding_windows(tokens, width)):
                if window in ids_by_window:
                    matched_positions.update(range(start, start + width))
                    item_ids |= ids_by_window[window]
        results.append((len(tokens), len(matched_positions), sorted(item_ids)))
    return results


def near_duplicates(rows: list[tuple]) -> list[tuple]:
    """Return each row's id, distinct shingle count and connected component id."""
    tokenized = [words((text or "").translate(_LOWER)) for _, text in rows]
    shingle_sets = [
        set(map(hash, sliding_windows(tokens, min(5, len(tokens)) or 1)))
        for tokens in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and 4 * min_size >= 3 * max_size
            and components[i] is not components[j]
        ):
            if 7 * len(shingle_sets[i] & shingle_sets[j]) >= 3 * (min_size + max_size):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return [
        (
            doc_id,
            len(shingles),
            min({rows[i][0] for i in component} - {None}, default=None),
        )
        for (doc_id, _), shingles, component in zip(rows, shingle_sets, components)
    ]


def repeated_passages(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's id, repeated word count, removed word count and remaining words."""
    distinct = sorted(set(rows), key=lambda row: (row[0] is not None, row[0]))
    counts = Counter(
        window for _, text in distinct for window in sliding_windows(words(text), width)
    )
    seen, results = set(), {}
    for row in distinct:
        tokens, repeated, removed = words(row[1]), set(), set()
        for start, window in enumerate(sliding_windows(tokens, width)):
            if counts[window] > 1:
                repeated.update(range(start, start + width))
                removed.update(range(start, start + width) if window in seen else ())
                seen.add(window)
        remaining = [word for i, word in enumerate(tokens) if i not in removed]
        results[row] = row[0], len(repeated), len(removed), remaining
    return [results[row] for row in rows]


def mix_targets(sizes: dict) -> dict:
    """Allocate 150% of the total size by cyclic weights 3, 1, 2, capping each source at 2x."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in weights if shares[name] > 2 * sizes[name]]
        if not over_cap:
            return {name: float(target) for name, target in (targets | shares).items()}
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]
