"""Mean paths over the first trees of a forest come from one walk of all its trees."""

import numpy as np
import pandas as pd

from cardrisk.models import isolation_forest as iforest


def test_first_trees_of_one_walk_match_smaller_forests():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(64, 3))
    grown = [(tree, *node) for tree in range(6) for node in iforest.grow_tree(points, rng, 6)]
    nodes = pd.DataFrame(grown, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])
    found = iforest.mean_paths(iforest.pack_forest(nodes), points, [2, 5, 6])
    for size, paths in zip([2, 5, 6], found):
        assert (paths == iforest.mean_path(iforest.pack_forest(nodes[nodes["tree"] < size]), points)).all()
