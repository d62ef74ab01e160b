"""Random graph generation and reference implementations of standard graph algorithms."""

import random
from collections import Counter, defaultdict


def random_edges(seed, nodes, edges):
    """Generate distinct directed edges, including self-loops, reciprocal edges and a hub node."""
    rng = random.Random(seed)
    ids = rng.sample(range(-5, 10 * nodes), nodes)
    return {
        (rng.choice(ids), rng.choice(ids + ids[:1] * (nodes // 4)))
        for _ in range(edges)
    } | {(ids[1], ids[1])}


def build_adjacency(edges):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    return adjacency


def both_ways(edges):
    return {*edges, *((dst, src) for src, dst in edges)}


def shortest_distances_from(adjacency, start, limit=None):
    """Return the BFS distance from `start` to each reachable node, counting only paths of at least one edge."""
    distances, frontier, hops = {}, {start}, 0
    while frontier and hops != limit:
        hops += 1
        frontier = {
            dst
            for src in frontier
            for dst in adjacency.get(src, ())
            if dst not in distances
        }
        distances |= dict.fromkeys(frontier, hops)
    return distances


def all_pairs_distances(edges):
    adjacency = build_adjacency(edges)
    return {
        (src, dst): hops
        for src in adjacency
        for dst, hops in shortest_distances_from(adjacency, src).items()
    }


def all_trails(edges, length):
    """Return every trail with exactly `length` edges as a tuple of its nodes."""
    trails, adjacency = list(edges), build_adjacency(edges)
    for _ in range(length - 1):
        trails = [
            (*t, dst)
            for t in trails
            for dst in adjacency[t[-1]]
            if (t[-1], dst) not in zip(t, t[1:])
        ]
    return trails


def modularity(edges, community):
    symmetric_edges = {(src, dst) for src, dst in both_ways(edges) if src != dst}
    volumes = Counter(community[src] for src, _ in symmetric_edges)
    internal_edge_count = sum(
        community[src] == community[dst] for src, dst in symmetric_edges
    )
    return internal_edge_count / len(symmetric_edges) - sum(
        (volume / len(symmetric_edges)) ** 2 for volume in volumes.values()
    )


def reference_pagerank(nodes, edges, iterations, damping=0.85):
    adjacency, ranks = build_adjacency(edges), dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(rank for node, rank in ranks.items() if not adjacency[node])
        new_ranks = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for src, dst in edges:
            new_ranks[dst] += damping * ranks[src] / len(adjacency[src])
        ranks = new_ranks
    return ranks
