"""Brute-force reference implementations of the corpus operators."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").encode().lower().decode())


def in_fold(doc_id, fold, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def hamming_distance(first, second):
    return ((first ^ second) % 2**64).bit_count()


def shingle_fingerprint(text, length=3):
    tokens = lower_words(text)
    shingles = (
        [
            tokens[start : start + length]
            for start in range(max(len(tokens) - length + 1, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def unigram_scores(training_texts, texts):
    """Return the token count, in-vocabulary token count and add-one smoothed log10 probability of each text."""
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    freqs_per_text = (
        [counts[token] for token in [*lower_words(text), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def capped_targets(sizes, weights, max_repeats=3):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(
            max_repeats * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: (
                max_repeats * sizes[s]
                if s in capped
                else remaining * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        over_cap = {
            source
            for source, target in targets.items()
            if target > max_repeats * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def unpack(pieces, capacity):
    """Reassemble each document's token IDs, asserting that the pieces are contiguous within each sequence."""
    sequence_lengths = Counter()
    documents = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert (
            piece["start"] == len(documents[piece["doc_id"]])
            and 4 * piece["length"] == len(piece["ids"]) > 0
        )
        documents[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    return documents


def assert_gradients_match(loss, parameters, gradients):
    """Check each gradient against a central finite difference of ``loss`` in a random direction."""
    rng = np.random.default_rng(1)
    for name, values in parameters.items():
        direction = 1e-6 * rng.normal(size=values.shape) * (gradients[name] != 0)
        loss_delta = loss({**parameters, name: values + direction}) - loss(
            {**parameters, name: values - direction}
        )
        assert loss_delta != 0
        assert math.isclose(
            loss_delta / 2, (gradients[name] * direction).sum(), rel_tol=1e-4
        ), name
