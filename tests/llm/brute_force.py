"""Python reference implementations of the exact corpus operators. Each takes one text or a dict of texts by ID."""

import hashlib
import itertools
import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import xxhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence, size):
    return [sequence[i : i + size] for i in range(len(sequence) - size + 1)]


def covered(starts, size, length):
    mask = [False] * length
    for start in starts:
        mask[start : start + size] = [True] * size
    return mask


def runs(mask):
    boundaries = [
        i for i, (a, b) in enumerate(zip([False, *mask], [*mask, False])) if a != b
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def compute_text_statistics(text):
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 5))
    repeated = covered(
        [i for i, ngram in enumerate(windows(tokens, 5)) if counts[ngram] > 1],
        5,
        len(tokens),
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        sum(repeated),
    )


def find_jaccard_components(texts, shingle_size, threshold_pct):
    """Return each document's distinct shingle count, connected component and degree, keyed by ID."""
    sets, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = tuple(words((text or "").translate(ASCII_LOWER)))
        sets[doc_id] = (
            set(windows(tokens, min(shingle_size, len(tokens)))) if tokens else set()
        )
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]
    component = {doc_id: doc_id for doc_id in texts}
    while any(component[a] != component[b] for a, b in edges):
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    degree = Counter(itertools.chain(*edges))
    return {
        doc_id: (len(sets[doc_id]), component[doc_id], degree[doc_id])
        for doc_id in texts
    }


def without_repeated_bytes(texts, window_size):
    """Deduplicate byte windows, keeping the first occurrence. Return the removed spans and remaining bytes by ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data, starts = (text or "").encode(), []
        for offset, window in enumerate(windows(data, window_size)):
            if window in seen:
                starts.append(offset)
            seen.add(window)
        mask = covered(starts, window_size, len(data))
        result[doc_id] = (
            runs(mask),
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
        )
    return result


def without_repeated_passages(texts, ngram_size):
    """Remove every occurrence of repeated word n-grams. Return the removed spans and remaining text by ID."""
    tokenized = {doc_id: tuple(words(text)) for doc_id, text in texts.items()}
    counts = Counter(
        ngram for tokens in tokenized.values() for ngram in windows(tokens, ngram_size)
    )
    result = {}
    for doc_id, tokens in tokenized.items():
        starts = [
            i
            for i, ngram in enumerate(windows(tokens, ngram_size))
            if counts[ngram] > 1
        ]
        mask = covered(starts, ngram_size, len(tokens))
        result[doc_id] = (
            runs(mask),
            " ".join(word for word, is_removed in zip(tokens, mask) if not is_removed),
        )
    return result


def detect_base_licenses(text):
    """Match the base license phrases. Return word and match counts, first and last match positions, and labels."""
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    ngrams = [
        (pos, " ".join(window))
        for size in (2, 3)
        for pos, window in enumerate(windows(tokens, size))
    ]
    matches = {pos: phrases[phrase] for pos, phrase in ngrams if phrase in phrases}
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(tokens),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def detect_base_personal_data(text):
    """Return ``(kind, start, end)`` for each valid match of the base PII patterns."""

    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card_number(match):
        reversed_digits = extract_digits(match)[::-1]
        checksum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and checksum % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    matches = (
        (kind, is_valid, match)
        for kind, regex, is_valid in rules
        for match in re.finditer(regex, text or "")
    )
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


def compute_mix_targets(sizes, weights, budget, max_epochs):
    """Return each source's target size, allocated by weight and capped at ``max_epochs`` times its input size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = dict(zip(sources, itertools.cycle(weights)))
    targets = {}
    while uncapped_weights:
        rate = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * rate > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * rate for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            del uncapped_weights[source]
    return targets


def simhash(text, shingle_size):
    tokens = words((text or "").translate(ASCII_LOWER))
    shingles = windows(tokens, min(shingle_size, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_hamming_components(fingerprints, max_distance):
    """Map each ID to the smallest ID in its connected component, given unsigned fingerprints keyed by ID."""
    ids = sorted(fingerprints)
    values, component = np.array([fingerprints[key] for key in ids], np.uint64), {}
    for start, start_id in enumerate(ids):
        stack = [start] if component.setdefault(start_id, start_id) == start_id else []
        while stack:
            neighbors = np.flatnonzero(
                np.bitwise_count(values ^ values[stack.pop()]) <= max_distance
            )
            unvisited = [i for i in neighbors.tolist() if ids[i] not in component]
            component |= {ids[i]: start_id for i in unvisited}
            stack += unvisited
    return component


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(values):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and each node's inclusion proof: its left and right sibling digests at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
    root, proofs = build_merkle_tree([sha256(*group) for group in groups], fanout)
    steps = [
        (group[:i], group[i + 1 :], proof)
        for group, proof in zip(groups, proofs)
        for i in range(len(group))
    ]
    return root, [
        [("".join(left), "".join(right)), *proof] for left, right, proof in steps
    ]


def build_merkle_proofs(rows, fanout):
    """Return ``(doc_id, source, leaf, subroot, root, proof)`` for each row. Rows must start with doc_id and source."""
    entries = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0], row_digest(row))):
        entries[row[1]].append((row[0], row_digest(row)))
    sources = sorted(
        entries, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_merkle_tree([leaf for _, leaf in entries[source]], fanout)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc_id, source, leaf, subroot, root, proof + subroot_proof)
        for source, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for (doc_id, leaf), proof in zip(entries[source], proofs)
    ]


def fold(digest, proof):
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest


def tokenize_words(text):
    return re.findall("[A-Za-z\xc0-\xff]+", (text or "").translate(ASCII_LOWER))


def group_spelling_variants(counts, min_frequency_ratio):
    """Return ``(word, form, root, n, n_near, form_n)`` for each word by enumerating its single-character edits."""
    letters = ["", *set("".join(counts))]
    neighbors = {}
    forms = {}
    for word in counts:
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        neighbors[word] = counts.keys() & {
            head + letter + tail for head, tail in splits for letter in letters
        } - {word}
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = (
            best
            if best and counts[best] >= min_frequency_ratio * counts[word]
            else None
        )

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]


class KneserNey:
    """Kneser-Ney language models for both classes, trained on ``(text, label)`` pairs of lowercase text."""

    def __init__(self, examples, discount, stem_bytes, toxic_weight):
        self.discount = discount
        self.stem_bytes = stem_bytes
        self.own_weight = toxic_weight
        self.counts = defaultdict(lambda: (Counter(), Counter()))
        for text, label in set(examples):
            for previous, word in set(self.pairs(text)):
                if not self.counts["after", previous][label][word]:
                    stem = word.encode()[:stem_bytes]
                    self.counts["within", stem][label][word] += 1
                    self.counts["stems"][label][stem] += 1
                self.counts["after", previous][label][word] += 1

    @staticmethod
    def pairs(text):
        return list(itertools.pairwise([None, *words(text)]))

    def level(self, context, event, label, backoff_prob=None, max_discounts=1):
        by_class = self.counts[context]
        pooled_counts = Counter(itertools.chain(*by_class))
        prob = (
            float(event not in pooled_counts) if backoff_prob is None else backoff_prob
        )
        for counts, count_cap in [(pooled_counts, 1), (by_class[label], max_discounts)]:
            if discounts := {
                other: self.discount * min(n, count_cap) for other, n in counts.items()
            }:
                prob = (
                    counts[event]
                    - discounts.get(event, 0)
                    + sum(discounts.values()) * prob
                ) / counts.total()
        return prob

    def probabilities(self, previous, word, label):
        stem = word.encode()[: self.stem_bytes]
        continuation = self.level("stems", stem, label) * self.level(
            ("within", stem), word, label
        )
        return continuation, self.level(
            ("after", previous), word, label, continuation, max_discounts=3
        )

    def log_ratio(self, text):
        by_class = (
            [self.probabilities(*bigram, label) for label in (0, 1)]
            for bigram in self.pairs(text)
        )
        probs = [
            order_probs for word_probs in by_class for order_probs in zip(*word_probs)
        ]
        toxic_log_prob = sum(
            math.log((1 - self.own_weight) * clean + self.own_weight * toxic)
            for clean, toxic in probs
        )
        return (toxic_log_prob - sum(math.log(clean) for clean, _ in probs)) / max(
            len(probs), 1
        )


def line_templates(texts, depth, min_docs, similarity):
    """Map ``(doc_id, line number)`` to the line's recurring template, omitting lines that have none."""

    def has_letter(tokens):
        return any(map(str.isalpha, "".join(tokens)))

    def get_signature(line):
        masked = tuple(
            "<*>" if re.search("[0-9]", token) else token for token in words(line)
        )
        return (masked, True) if has_letter(masked) else (tuple(words(line)), False)

    signatures = {
        (n, i): get_signature(line)
        for n, text in texts.items()
        for i, line in enumerate((text or "").split("\n"))
    }
    texts_by_signature = defaultdict(set)
    leaves = defaultdict(dict)
    templates = {}
    for (doc_id, _), signature in signatures.items():
        texts_by_signature[signature].add(texts[doc_id])
    for (tokens, is_masked), docs in texts_by_signature.items():
        if tokens and len(docs) >= min_docs:
            templates[tokens] = " ".join(tokens)
        if is_masked:
            leaves[len(tokens), tokens[:depth]][tokens] = (
                {tokens} if tokens in templates else docs
            )

    for (size, _), leaf in leaves.items():
        support = Counter(
            field
            for tokens, docs in leaf.items()
            for field in enumerate(tokens)
            for _ in docs
        )
        min_constants, clusters = min(
            size, depth + math.ceil(similarity * (size - depth))
        ), defaultdict(set)
        for tokens, sign in itertools.product(leaf, (1, -1)):
            frequent = [
                field for field in enumerate(tokens) if support[field] >= min_docs
            ]
            ranks = {
                field: support[field] * (1 if field[0] < depth else sign)
                for field in frequent
            }
            for threshold in sorted(ranks.values(), reverse=True):
                constants = frozenset(
                    field for field in frequent if ranks[field] >= threshold
                )
                if len(constants) >= min_constants and has_letter(
                    token for _, token in constants
                ):
                    clusters[constants].add(tokens)
                    break
        groups = [
            group
            for group in clusters.values()
            if len(set().union(*map(leaf.get, group))) >= min_docs
        ]
        group_constants = [
            set.intersection(*(set(enumerate(tokens)) for tokens in group))
            for group in groups
        ]
        for tokens in leaf:
            direct_matches = [
                constants
                for constants, group in zip(group_constants, groups)
                if tokens in group
            ]
            candidates = direct_matches or filter(
                set(enumerate(tokens)).issuperset, group_constants
            )
            if rendered := [
                " ".join(by_pos.get(i, "<*>") for i in range(size))
                for by_pos in map(dict, candidates)
            ]:
                templates[tokens] = min(rendered)
    return {
        line_key: templates[tokens]
        for line_key, (tokens, _) in signatures.items()
        if tokens in templates
    }
