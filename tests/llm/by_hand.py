"""Unoptimised pure-Python reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

from xxhash import xxh64_intdigest


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def runs(values: list, length: int) -> list[tuple]:
    return [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def smallest_connected(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def simhash(text: str | None, shingle_words: int = 3) -> int:
    tokens = words(ascii_lower(text))
    shingles = runs(tokens, min(shingle_words, len(tokens))) if tokens else []
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash_groups(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    similar_pairs = (
        (left, right)
        for left, right in pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
    )
    return smallest_connected(fingerprints, similar_pairs)


def index_benchmark_ngrams(
    items: list[tuple], ngram_size: int = 10
) -> dict[tuple, set]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        if tokens := _tokenize_words(text):
            for ngram in runs(tokens, min(ngram_size, len(tokens))):
                ngram_index.setdefault(ngram, set()).add(item_id)
    return ngram_index


def find_benchmark_overlap(
    text: str | None, ngram_index: dict[tuple, set]
) -> tuple[int, list[int], list]:
    """Return the word count, the positions of matched words, and the matching benchmark item IDs."""
    tokens = _tokenize_words(text)
    matched_positions = set()
    item_ids = set()
    for length in set(map(len, ngram_index)):
        for start, ngram in enumerate(runs(tokens, length)):
            if ngram in ngram_index:
                matched_positions.update(range(start, start + length))
                item_ids |= ngram_index[ngram]
    return len(tokens), sorted(matched_positions), sorted(item_ids - {None})


def jaccard(left: str, right: str, shingle_words: int = 5) -> float:
    left_shingles, right_shingles = (
        set(runs(words(text.lower()), shingle_words)) for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def quality_measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = runs(tokens, 3)
    counts = Counter(trigrams)
    repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * repeated_words > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def compute_mix_targets(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: int
) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def secrets(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return _spans(
        text,
        assign=(assignment_pattern, lambda match: len(match[2]) >= 6),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    )


def personal_data(text: str | None) -> list[tuple]:
    def extract_digits(match) -> list[int]:
        return [int(character) for character in match[0] if character.isdigit()]

    def is_valid_card_number(match) -> bool:
        luhn_values = [
            value * (1 + position % 2)
            for position, value in enumerate(reversed(extract_digits(match)))
        ]
        return (
            12 <= len(luhn_values) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_values) % 10 == 0
        )

    return _spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        card=(r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        phone=(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    )


def _spans(text: str | None, **rules: tuple) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def _tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
