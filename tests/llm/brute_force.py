"""Brute-force Python reference implementations of the operators, without hashing or approximation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations, groupby

import numpy as np

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def remove_duplicate_windows(texts: Texts, k: int) -> dict[int, list[str]]:
    """Return each document's words, removing k-grams that occur in a document with a smaller ID."""
    first_doc_by_ngram, deduplicated = {}, {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - k + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + k]), doc_id)
                < doc_id
            ):
                duplicate_positions.update(range(start, start + k))
        deduplicated[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
    return deduplicated


def without_repeated_bytes(texts: Texts, size: int) -> dict[int, tuple[bytes, int]]:
    """Remove every occurrence of each repeated substring of ``size`` bytes.

    Return the remaining bytes and the number of removed spans for each document.
    """
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[start : start + size]
        for data in encoded.values()
        for start in range(len(data) - size + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - size + 1):
            if counts[data[start : start + size]] > 1:
                duplicate_mask[start : start + size] = [True] * size
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = remaining, sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask)
        )
    return results


def near_copy_groups(texts: Texts, width: int) -> list[tuple[int, int, int, bool]]:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8.

    Return sorted tuples of (document ID, shingle count, component ID, keep flag).
    """
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    union_sizes = {
        (a, b): len(shingles[a]) + len(shingles[b]) - count
        for (a, b), count in intersection_sizes.items()
    }
    edges = [
        pair
        for pair, count in intersection_sizes.items()
        if 100 * count >= 80 * union_sizes[pair]
    ]
    component_ids = components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def is_contaminated(
    text: str | None, item: str | None, window=13, substitutions=2, min_words=7
) -> bool:
    """Return whether ``text`` and ``item`` share a word n-gram, within the substitution limit."""
    text_words, item_words = (
        re.findall(rb"[a-z0-9\x80-\xff]+", (value or "").encode().lower())
        for value in (text, item)
    )
    width = min(window, len(item_words))
    max_mismatches = substitutions if width == window else 0
    return width >= min_words and any(
        sum(
            a != b for a, b in zip(text_words[i : i + width], item_words[j : j + width])
        )
        <= max_mismatches
        for i in range(len(text_words) - width + 1)
        for j in range(len(item_words) - width + 1)
    )


def find_similar_vector_groups(
    vectors: Mapping[int, list | None],
) -> list[tuple[int, int, int, bool]]:
    """Cluster vectors at a cosine similarity threshold of 0.95.

    Return sorted tuples of (vector ID, degree, component ID, keep flag).
    """
    arrays = {key: np.array(value or [0], float) for key, value in vectors.items()}
    finite_vectors = {
        key: array for key, array in arrays.items() if np.isfinite(array).all()
    }
    unit_vectors = {
        key: array / np.linalg.norm(array)
        for key, array in finite_vectors.items()
        if array.any()
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if unit_vectors[a] @ unit_vectors[b] >= 0.95
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = components(vectors, edges)
    return [
        (key, degrees[key], component_ids[key], component_ids[key] == key)
        for key in sorted(vectors)
    ]
