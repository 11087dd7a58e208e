"""Single-machine reference implementations for validating the distributed graph algorithms.

An edge is ``(project_id, user_id, weight)`` and a node is ``(node_type, node_id)``.
"""

from collections import Counter, defaultdict

import numpy as np


def build_adjacency(edges):
    graph = defaultdict(Counter)
    for project_id, user_id, weight in edges:
        graph["project", project_id]["user", user_id] = weight
        graph["user", user_id]["project", project_id] = weight
    return graph


def connected_components(graph, nodes=None):
    """Return connected components as node sets, optionally of the subgraph induced by ``nodes``."""
    unvisited = set(graph if nodes is None else nodes)
    components = []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += unvisited & graph[node].keys()
            unvisited -= graph[node].keys()
        components.append(set(component))
    return components


def exact_page_rank(graph, damping=0.85):
    weights = np.array([[graph[a][b] for b in graph] for a in graph], dtype=float)
    coefficients = np.eye(len(graph)) - damping * weights / weights.sum(axis=0)
    ranks = np.linalg.solve(coefficients, np.ones(len(graph)))
    return dict(zip(graph, ranks / ranks.sum()))


def contract_graph(graph, labels):
    contracted = defaultdict(Counter)
    for node, neighbours in graph.items():
        for neighbour, weight in neighbours.items():
            contracted[labels[node]][labels[neighbour]] += weight
    return contracted


def modularity(graph, labels):
    communities = contract_graph(graph, labels)
    total_weight = sum(edges.total() for edges in communities.values())
    internal_fraction = (
        sum(edges[community] for community, edges in communities.items()) / total_weight
    )
    return internal_fraction - sum(
        (edges.total() / total_weight) ** 2 for edges in communities.values()
    )


def louvain(graph):
    labels = {node: node for node in graph}
    volumes = {node: edges.total() for node, edges in graph.items()}
    total_weight, moved = sum(volumes.values()), True
    while moved:
        moved = False
        for node, edges in graph.items():
            degree, old_label = edges.total(), labels[node]
            volumes[old_label] -= degree
            community_weights = Counter({old_label: 0})
            for neighbour, weight in edges.items():
                community_weights[labels[neighbour]] += weight * (neighbour != node)
            labels[node] = max(
                community_weights,
                key=lambda c: community_weights[c] * total_weight - degree * volumes[c],
            )
            volumes[labels[node]] += degree
            moved |= labels[node] != old_label
    if len(set(labels.values())) == len(graph):
        return labels
    merged_labels = louvain(contract_graph(graph, labels))
    return {node: merged_labels[label] for node, label in labels.items()}
