"""Brute-force reference implementations for tests, written for clarity rather than speed."""

from collections import Counter, defaultdict
from itertools import combinations


def pair_weights(rows):
    items_by_key = defaultdict(list)
    for key, item in rows:
        items_by_key[key].append(item)
    pairs = (
        pair
        for items in items_by_key.values()
        for pair in combinations(sorted(items), 2)
    )
    return Counter((a, b) for a, b in pairs if a != b)


def item_pairs(rows, min_support):
    return [
        (*pair, weight)
        for pair, weight in pair_weights(rows).items()
        if weight >= min_support
    ]


def successors(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def reverse(edges):
    return [(dst, src) for src, dst in edges]


def hop_counts(sources, adjacency, excluded=()):
    hops = dict.fromkeys(sources, 0)
    queue = list(hops)
    for node in queue:
        for successor in adjacency[node]:
            if successor not in hops and successor not in excluded:
                hops[successor] = hops[node] + 1
                queue.append(successor)
    return hops


def strong_components(nodes, edges):
    """Return each node's strongly connected component as ``{node: (min node id, size)}``."""
    forward = successors(edges)
    backward = successors(reverse(edges))
    labels = {}
    for node in nodes:
        if node not in labels:
            descendants, ancestors = (
                hop_counts([node], adj, labels) for adj in (forward, backward)
            )
            members = descendants.keys() & ancestors.keys()
            labels.update(dict.fromkeys(members, (min(members), len(members))))
    return labels


def components(nodes, edges):
    labels = strong_components(nodes, [*edges, *reverse(edges)])
    return [(node, *component) for node, component in labels.items()]


def bow_tie(nodes, edges):
    labels = strong_components(nodes, edges)
    core, _ = min(labels.values(), key=lambda component: (-component[1], component[0]))
    descendants = hop_counts([core], successors(edges))
    ancestors = hop_counts([core], successors(reverse(edges)))
    zones = {(True, True): "core", (False, True): "in", (True, False): "out"}
    return [
        (
            node,
            *labels[node],
            zones.get((node in descendants, node in ancestors), "other"),
        )
        for node in nodes
    ]


def page_rank(nodes, edges, iterations=20):
    adjacency, n = successors(edges), len(nodes)
    scores = dict.fromkeys(nodes, 1 / n)
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not adjacency[node])
        new_scores = dict.fromkeys(nodes, 0.15 / n + 0.85 * dangling_mass / n)
        for src, dst in edges:
            new_scores[dst] += 0.85 * scores[src] / len(adjacency[src])
        scores = new_scores
    return scores.items()


def core_numbers(pairs):
    adjacency = successors([*pairs, *reverse(pairs)])
    degrees = {node: len(neighbors) for node, neighbors in adjacency.items()}
    result, k = [], 0
    while adjacency:
        node = min(adjacency, key=lambda candidate: len(adjacency[candidate]))
        k = max(k, len(adjacency[node]))
        result.append((node, degrees[node], k))
        for neighbor in adjacency.pop(node):
            adjacency[neighbor].discard(node)
    return result


def modularity(weighted_pairs, community):
    total_weight = sum(weight for _, _, weight in weighted_pairs)
    intra_weight, strength = 0, Counter()
    for a, b, weight in weighted_pairs:
        intra_weight += weight * (community[a] == community[b])
        strength[community[a]] += weight
        strength[community[b]] += weight
    return intra_weight / total_weight - sum(
        (s / (2 * total_weight)) ** 2 for s in strength.values()
    )
