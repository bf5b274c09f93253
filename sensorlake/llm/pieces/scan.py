"""Parallel scan over max-plus matrices to find the best state at every chunk boundary.

The max-plus product is associative, so the up-sweep tree-reduces groups of consecutive matrices
to one matrix per document. The down-sweep then uses each group's entry and exit states to resolve
the states between its children. Each aggregation collects only one group of a document, and the
tree depth is logarithmic in the length of the longest document.
"""

from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    udf,
)

from sensorlake.sources.scratch import materialise

Matrix = list[list[float]]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product, subtracting its maximum to avoid losing precision."""
    product = (left[:, :, None] + right[None]).max(axis=1)
    return product - product.max()


def _max_plus_product(matrices: list[Matrix]) -> Matrix:
    return reduce(max_plus, map(np.array, matrices)).tolist()


def states_between(
    matrices: list[Matrix], entry: int, exit: int
) -> list[tuple[int, int]]:
    """Return each matrix's entry and exit state on the best path from ``entry`` to ``exit``."""
    transitions = [np.array(matrix) for matrix in matrices]
    forward_scores = list(
        accumulate(transitions[1:], max_plus, initial=transitions[0][[entry]])
    )
    states = [exit]
    for scores, transition in zip(forward_scores[-2::-1], transitions[:0:-1]):
        states.append(int(np.argmax(scores[0] + transition[:, states[-1]])))
    return list(pairwise([entry, *reversed(states)]))


def compute_boundary_states(
    nodes_df: DataFrame, max_nodes: int, fan_in: int
) -> DataFrame:
    """Compute ``entry`` and ``exit`` states for each (``document``, ``node``, ``matrix``) row.

    Each document must have at most ``max_nodes`` nodes, indexed from 0, and exactly one initial
    and one final state.
    """
    ordered_matrices = sort_array(collect_list(struct("node", "matrix")))["matrix"]
    parent_node = floor(col("node") / fan_in).alias("node")
    groups_df = nodes_df.groupBy("document", parent_node).agg(
        ordered_matrices.alias("matrices")
    )
    if max_nodes <= fan_in:
        groups_df = groups_df.withColumns({"entry": lit(0), "exit": lit(0)})
    else:
        groups_df = materialise(groups_df, "matrices")
        product_udf = udf(_max_plus_product, "array<array<double>>", useArrow=False)
        parents_df = groups_df.select(
            "document", "node", product_udf("matrices").alias("matrix")
        )
        parent_states_df = compute_boundary_states(
            parents_df, -(-max_nodes // fan_in), fan_in
        )
        groups_df = groups_df.join(parent_states_df, ["document", "node"])

    states_udf = udf(
        states_between, "array<struct<entry:int, exit:int>>", useArrow=False
    )
    children_df = groups_df.select(
        "document", "node", posexplode(states_udf("matrices", "entry", "exit"))
    )
    return children_df.select(
        "document", (col("node") * fan_in + col("pos")).alias("node"), "col.*"
    )
