"""Brute-force reference implementations of the matching rules in plain Python."""

from itertools import combinations


def common_length(a, b):
    prev_row = [0] * (len(b) + 1)
    for char_a in a:
        row = [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(prev_row[j + 1], row[j])
            )
        prev_row = row
    return prev_row[-1]


def score(a, b):
    return 200 * common_length(a, b) / (len(a) + len(b))


def matches(a, b, threshold=90):
    passes_length_filter = 200 * min(len(a), len(b)) >= threshold * (len(a) + len(b))
    return bool(a and b) and passes_length_filter and score(a, b) >= threshold


def find_matching_pairs(keys, threshold=90):
    pairs = combinations(sorted(set(keys)), 2)
    return {(a, b): score(a, b) for a, b in pairs if matches(a, b, threshold)}


def greedy_independent_set(nodes, is_adjacent):
    selected = []
    for node in nodes:
        if not any(is_adjacent(selected_node, node) for selected_node in selected):
            selected.append(node)
    return selected


def groups(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def misspell(random, text, n_edits, alphabet):
    """Return ``text`` with ``n_edits`` random character insertions or deletions."""
    chars = list(text)
    for _ in range(n_edits):
        if chars and random.random() < 0.5:
            del chars[random.randrange(len(chars))]
        else:
            chars.insert(random.randint(0, len(chars)), random.choice(alphabet))
    return "".join(chars)
