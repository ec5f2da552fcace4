"""Brute-force reference implementations of the corpus operators."""

import itertools
import re
from collections import Counter


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def shingles(text: str, size: int) -> frozenset:
    tokens = tuple(words(text.encode().lower().decode()))
    return frozenset(windows(tokens, min(size, len(tokens))) if tokens else ())


def jaccard_pairs(
    shingle_sets: dict[int, frozenset], percent: int
) -> dict[tuple[int, int], float]:
    pair_sizes = (
        (
            left,
            right,
            overlap,
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap,
        )
        for left, right in itertools.combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
    )
    return {
        (left, right): overlap / union
        for left, right, overlap, union in pair_sizes
        if 100 * overlap >= percent * union
    }


def similarity_classes(
    texts: dict[int, str], size: int = 5, percent: int = 75
) -> list[tuple[int, int, int]]:
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in jaccard_pairs(shingle_sets, percent):
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def deduplicate_word_spans(texts: dict[int, str], size: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, duplicate_positions = tuple(words(texts[doc_id])), set()
        for start, window in enumerate(windows(tokens, size)):
            if window in seen:
                duplicate_positions.update(range(start, start + size))
            seen.add(window)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(tokens)
            if position not in duplicate_positions
        ]
    return deduplicated


def deduplicate_byte_spans(
    texts: dict[int, str], size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each document."""
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        window for data in encoded.values() for window in windows(data, size)
    )
    result = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows(data, size)):
            if counts[window] > 1:
                duplicate_mask[start : start + size] = b"x" * size
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return result


def base_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated_positions = {
        start + i
        for start, trigram in enumerate(windows(tokens, 3))
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def top_inner_products(
    queries: dict, candidates: dict, k: int, skip_same_id: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        candidate_ids = [
            candidate_id
            for candidate_id in candidates
            if candidate_id != query_id or not skip_same_id
        ]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, candidates[candidate_id])), candidate_id)
            for candidate_id in candidate_ids
        )
        results += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def capped_targets(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped and weight
        }
        targets = {
            source: (budget - sum(capped.values()))
            * uncapped[source]
            / sum(uncapped.values())
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | capped | targets
        capped |= newly_capped
