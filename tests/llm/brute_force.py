"""Brute-force reference implementations of the corpus operators, written from their specifications."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def jaccard_groups(texts, shingle_words, percent):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - shingle_words, 0) + 1) if words else ()
        shingles[doc_id] = {" ".join(words[i : i + shingle_words]) for i in starts}
    neighbors = defaultdict(set)
    ids_by_size = sorted(
        (doc_id for doc_id in shingles if shingles[doc_id]),
        key=lambda doc_id: len(shingles[doc_id]),
    )
    for index, a in enumerate(ids_by_size):
        for b in ids_by_size[index + 1 :]:
            if 100 * len(shingles[a]) < percent * len(shingles[b]):
                break
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= percent * (
                len(shingles[a]) + len(shingles[b]) - overlap
            ):
                neighbors[a].add(b)
                neighbors[b].add(a)
    component = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        dict(
            doc_id=d,
            n_shingles=len(shingles[d]),
            component_id=component[d],
            n_links=len(neighbors[d]),
        )
        for d in shingles
    ]


def text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return dict(
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=len(re.findall(r"[#*$%&|<>]", text or "")),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=n_repeated,
        base_failed=len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def tokenize_license_text(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def detect_licenses(text, templates, percent):
    words = tokenize_license_text(text)
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    mentions = [
        (i, label)
        for i in range(len(words))
        for label, p in phrases.items()
        if words[i : i + len(p)] == p
    ]
    matches, template_scores = [], {}
    for label, template in templates:
        vocab, window_size = set(tokenize_license_text(template)), math.ceil(
            1.25 * len(tokenize_license_text(template))
        )
        for start in (
            range(len(words))
            if 100 * len(vocab.intersection(words)) >= percent * len(vocab)
            else ()
        ):
            positions = {
                pos
                for pos in range(start, min(start + window_size, len(words)))
                if words[pos] in vocab
            }
            matched_words = {words[pos] for pos in positions}
            if start in positions and 100 * len(matched_words) >= percent * len(vocab):
                matches.append(
                    (label, matched_words, positions, len(matched_words) / len(vocab))
                )
    for label, matched_words, positions, containment in matches:
        if not any(
            matched_words < other_words and positions & other_pos
            for _, other_words, other_pos, _ in matches
        ):
            template_scores[label] = max(template_scores.get(label, 0), containment)
    mentioned_labels = {label for _, label in mentions}
    return dict(
        n_words=len(words),
        n_base=len(mentions),
        first_word=mentions[0][0] if mentions else None,
        last_word=mentions[-1][0] if mentions else None,
        base_labels=",".join(sorted(mentioned_labels)),
        labels=",".join(sorted(mentioned_labels | set(template_scores))),
        score=1.0 if mentions else max(template_scores.values(), default=0.0),
    )


def mix_targets(source_sizes, max_copies=3):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > max_copies * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_copies * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def pivotal_outcomes(pivot, remaining):
    """Yield (selected keys, probability) for each outcome of ordered pivotal sampling over (key, size, mass) units."""
    if not remaining:
        yield [pivot[0]] * (2 * pivot[2] >= pivot[1]), 1.0
        return
    next_unit = remaining[0]
    total_mass = pivot[2] + remaining[0][2]
    gain = min(total_mass, pivot[1]) - pivot[2]
    loss = min(total_mass, next_unit[1]) - next_unit[2]
    for recipient, donor, weight in (
        (pivot, next_unit, loss),
        (next_unit, pivot, gain),
    ):
        is_selected = total_mass >= recipient[1]
        next_pivot = (
            (*donor[:2], total_mass - recipient[1])
            if is_selected
            else (*recipient[:2], total_mass)
        )
        for selected_keys, probability in pivotal_outcomes(next_pivot, remaining[1:]):
            yield [recipient[0]] * is_selected + selected_keys, probability * weight / (
                gain + loss
            )


def compute_boilerplate_ratios(rows):
    """Return the fraction of normalized characters in boilerplate lines for each (doc_id, text, host) row.

    A line is boilerplate if it appears in more than three documents from the same host.
    """
    lines = {
        doc_id: re.sub(r"[0-9 \t\v\f\r]", "", text.lower()).split("\n")
        for doc_id, text, _ in rows
    }
    doc_freq = Counter(
        (host, line) for doc_id, _, host in rows for line in set(lines[doc_id])
    )
    return {
        doc_id: sum(len(line) for line in lines[doc_id] if doc_freq[host, line] > 3)
        / (len("".join(lines[doc_id])) or 1)
        for doc_id, _, host in rows
    }


def compute_alignment_score(item, passage):
    dp = defaultdict(int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            dp[i, j] = max(
                0,
                dp[i - 1, j - 1] + (2 if a == b else -1),
                dp[i - 1, j] - 1,
                dp[i, j - 1] - 1,
            )
    return max(dp.values(), default=0)


def phrase_count(text, reference):
    n_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in reference:
            length += 1
        n_phrases, text = n_phrases + 1, text[length:]
    return n_phrases


def remove_template_lines(texts):
    """Remove repeated template lines by comparing each line with every earlier one. Assumes texts have no digits."""
    occurrences_by_template = {}
    for doc_id in sorted(texts):
        for line_no, line in enumerate(texts[doc_id].split("\n")):
            if tokens := tuple(split_words(line)):
                occurrences_by_template.setdefault(tokens, [])
            for template, occurrences in occurrences_by_template.items():
                if (len(template), template[:2]) == (len(tokens), tokens[:2]):
                    n_mismatches = sum(a != b for a, b in zip(template, tokens))
                    if n_mismatches <= max(
                        min(math.ceil(15 * len(tokens) / 100), len(tokens) - 4), 0
                    ):
                        occurrences.append((doc_id, line_no))
    dropped_lines = set()
    for template, occurrences in occurrences_by_template.items():
        n_docs = len({doc_id for doc_id, _ in occurrences})
        if n_docs >= 5 or (n_docs - 1) * len(template) > 50:
            dropped_lines.update(occurrences[1:])
    return {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in dropped_lines
        )
        for doc_id, text in texts.items()
    }


def product_quantize(vectors, n_subspaces, n_centroids, n_iterations=2):
    """Return the trained codebooks and each vector's code and squared error. Vectors must be sorted by ID."""
    sub_dim = math.ceil(max(map(len, vectors)) / n_subspaces)
    padded = [
        [math.floor(256 * x) for x in vector]
        + [0] * (n_subspaces * sub_dim - len(vector))
        for vector in vectors
    ]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, entry)), index)
            for index, entry in enumerate(codebook)
        )

    codebooks, assignments = [], []
    for start in range(0, n_subspaces * sub_dim, sub_dim):
        subvectors = [vector[start : start + sub_dim] for vector in padded]
        codebook = subvectors[:n_centroids]
        for _ in range(n_iterations):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[find_nearest_centroid(subvector, codebook)[1]].append(
                    subvector
                )
            codebook = [
                [sum(xs) // len(xs) for xs in zip(*clusters[i])] or entry
                for i, entry in enumerate(codebook)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(index for _, index in row), sum(error for error, _ in row))
        for row in zip(*assignments)
    ]


def importance_sample(rows, target_texts, ngram_sizes, n_buckets, percent, min_words):
    def hash_ngrams(text):
        words = tokenize_license_text(text)
        ngrams = [
            " ".join(words[i : i + size])
            for size in ngram_sizes
            for i in range(len(words) - size + 1)
        ]
        return [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]

    source = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target = Counter(bucket for text in target_texts for bucket in hash_ngrams(text))
    source_total = source.total() + n_buckets
    target_total = target.total() + n_buckets
    ratios = {
        bucket: (target[bucket] + 1) * source_total / ((s + 1) * target_total)
        for bucket, s in source.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    scored = []
    for doc_id, text in rows:
        features = hash_ngrams(text)
        h = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, features))
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        counts = dict(
            n_words=len(tokenize_license_text(text)), n_features=len(features)
        )
        scored.append(
            dict(doc_id=doc_id, weight=weight, score=weight + noise, rank=None) | counts
        )
    eligible = [row for row in scored if row["n_words"] >= min_words]
    eligible.sort(
        key=lambda row: (-row["score"], row["doc_id"] is None, row["doc_id"] or 0)
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row["rank"] = rank
    return scored


def find_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            hashlib.sha256((text or "").translate(ASCII_LOWER).encode()).digest()
        ].append(doc_id)
    for digest, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            dict(
                doc_id=n,
                keep_id=keep_id,
                group_size=len(ids),
                kept=n == keep_id,
                digest=digest,
            )
            for n in ids
        )
