"""Split the k-nearest-neighbour graph of sampled vectors into balanced partitions with a small edge cut."""

import numpy as np

_ROW_BATCH_SIZE = 256
_DIFFUSION_STEPS = 40
_EXCHANGE_STEPS = 10


def build_knn_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector and its ``k`` nearest neighbours, or of all vectors if there are too few."""
    count = min(k + 1, len(vectors))
    centred = vectors - vectors.mean(axis=0)
    half_sq_norms = np.square(centred).sum(axis=1) / 2
    neighbours = np.empty((len(vectors), count), np.int64)
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        neighbours[batch] = np.argpartition(
            half_sq_norms - centred[batch] @ centred.T, count - 1, axis=1
        )[:, :count]
    return neighbours


def partition_graph(neighbours: np.ndarray, num_parts: int) -> np.ndarray:
    """Assign each node a partition label by recursive bisection. Partition sizes are equal up to rounding."""
    src = np.repeat(np.arange(len(neighbours)), neighbours.shape[1])
    dst = neighbours.ravel()
    edges = np.array([np.append(src, dst), np.append(dst, src)])
    return _partition_recursively(
        edges, len(neighbours), num_parts, np.random.default_rng(0)
    )


def _partition_recursively(
    edges: np.ndarray, num_nodes: int, num_parts: int, rng: np.random.Generator
) -> np.ndarray:
    labels = np.zeros(num_nodes, np.int64)
    if num_parts > 1:
        lower_parts = num_parts // 2
        is_upper = _bisect(edges, num_nodes, num_nodes * lower_parts // num_parts, rng)
        for mask, offset, part_count in (~is_upper, 0, lower_parts), (
            is_upper,
            lower_parts,
            num_parts - lower_parts,
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            labels[mask] = offset + _partition_recursively(
                subgraph_edges, mask.sum(), part_count, rng
            )
    return labels


def _bisect(
    edges: np.ndarray, num_nodes: int, lower_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a mask of the nodes in the upper partition, leaving exactly ``lower_size`` in the lower one.

    Random values diffused along the edges converge slowest across the weakest cut, so sorting them gives an initial
    split. It is then refined by ranking nodes by their neighbours' assignments and swapping equal numbers of nodes.
    """
    degrees = np.maximum(np.bincount(edges[0], minlength=num_nodes), 1)

    def average_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], num_nodes) / degrees

    def split_by_rank(values: np.ndarray) -> np.ndarray:
        is_upper = np.ones(num_nodes, bool)
        is_upper[np.argsort(values, kind="stable")[:lower_size]] = False
        return is_upper

    values = rng.normal(size=num_nodes)
    for _ in range(_DIFFUSION_STEPS):
        values = average_neighbours(values - values.mean())
    is_upper = split_by_rank(values)
    for _ in range(_EXCHANGE_STEPS):
        is_upper = split_by_rank(average_neighbours(is_upper))
    return is_upper
