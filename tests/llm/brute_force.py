"""Brute-force reference implementations of the corpus operators, independent of the library."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import log10

import numpy as np

from tests.llm.corpus import words

END_TOKEN = None


def count_ngrams(texts, order):
    counts = Counter()
    for text in texts:
        tokens = [END_TOKEN, *words(text, fold=True), END_TOKEN]
        for end in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)
            )
    return counts


def compute_log_probabilities(texts, counts, order=1, prior=1.0):
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + len(unigram_counts) + 1
    scores = []
    for text in texts:
        tokens = [END_TOKEN, *words(text, fold=True), END_TOKEN]
        score = 0.0
        for end in range(2, len(tokens) + 1):
            probability = (counts[(tokens[end - 1],)] + 1) / smoothed_total
            for n in range(2, min(order, end) + 1):
                ngram = tuple(tokens[end - n : end])
                probability = (counts[ngram] + prior * probability) / (
                    counts[ngram[:-1]] + prior
                )
            score += log10(probability)
        scores.append(score)
    return scores


def get_shingles(text, width):
    tokens = words(text, fold=True)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def find_near_duplicate_roots(texts_by_id, width):
    shingles = {
        doc_id: get_shingles(text, width) for doc_id, text in texts_by_id.items()
    }

    def meets_jaccard_threshold(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    return find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ],
    )


def remove_duplicate_spans(texts_by_id, window_size):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts_by_id.items()):
        tokens = words(text)
        ngrams = [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]
        duplicate_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window_size)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduplicated


def compute_base_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def find_nearest_neighbours(vectors_by_id, query_id, k):
    query = np.array(vectors_by_id[query_id], float)
    scores = {
        id_: float(np.sum(query * vector)) for id_, vector in vectors_by_id.items()
    }
    ranked_ids = sorted(scores.keys() - {query_id}, key=lambda id_: (-scores[id_], id_))
    return [(id_, scores[id_]) for id_ in ranked_ids[:k]]


def compute_mix_targets(sizes, weights, scale, max_repeats):
    targets = {}
    remaining_budget = Fraction(scale) * sum(sizes.values())
    pending = sorted(sizes, key=lambda source: Fraction(sizes[source], weights[source]))
    while pending:
        share = (
            remaining_budget
            * weights[pending[0]]
            / sum(weights[source] for source in pending)
        )
        source = pending.pop(0)
        targets[source] = min(share, max_repeats * sizes[source])
        remaining_budget -= targets[source]
    return targets


def apportion_by_highest_quotient(total, weights, limits):
    allocations = [0] * len(weights)
    for _ in range(total):
        eligible = [
            i for i in range(len(weights)) if weights[i] and allocations[i] < limits[i]
        ]
        if eligible:
            allocations[
                max(
                    eligible,
                    key=lambda i: (Fraction(weights[i], 2 * allocations[i] + 1), -i),
                )
            ] += 1
    return allocations


def worst_fit_decreasing(lengths, capacity):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= capacity:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    return sorted(pack_sizes)
