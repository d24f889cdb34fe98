"""Graph algorithms implemented as iterative joins and aggregations over edge DataFrames with bigint node ids.

Neighbours are never collected into lists, so high-degree nodes get partial aggregation like any other hot key. State is
checkpointed to shared storage between iterations to keep query plans short; only convergence metrics reach the driver.
"""

from farehouse.operators.graphs.communities import communities
from farehouse.operators.graphs.components import connected_components
from farehouse.operators.graphs.pagerank import pagerank
from farehouse.operators.graphs.paths import shortest_paths

__all__ = ["communities", "connected_components", "pagerank", "shortest_paths"]
