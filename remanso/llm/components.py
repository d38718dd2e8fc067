"""Connected components of an edge list, with edges contracted within each partition before any global pass."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.llm.corpus import stored, stores_result
from remanso.llm.tasks import map_partitions
from remanso.operators.graphs import connected_components

LINKS_PER_TASK = 1 << 20


@stores_result
def components(links: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest id in its component. Roots are omitted.

    Each task contracts about `LINKS_PER_TASK` edges into star graphs. Overlapping stars from different tasks are
    then merged by joins, in a number of iterations logarithmic in the length of the longest chain.
    """
    links = stored(links.toDF("one", "other"))
    num_tasks = math.ceil(links.count() / LINKS_PER_TASK)
    partitioned_df = (
        links.repartitionByRange(num_tasks, F.least("one", "other"), "one", "other")
        if num_tasks > 1
        else links.coalesce(1)
    )
    contracted_df = map_partitions(
        partitioned_df, _contract_edges, "node long, root long"
    )
    return connected_components(contracted_df) if num_tasks > 1 else contracted_df


def _contract_edges(links: pa.Table) -> list[np.ndarray]:
    return list(
        contract_to_stars(np.stack([column.to_numpy() for column in links.columns]))
    )


def contract_to_stars(links: np.ndarray) -> np.ndarray:
    """Contract a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
