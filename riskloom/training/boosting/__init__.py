"""Gradient-boosted trees for log loss, with a leaf limit and early stopping on exact held-out AUC.

MLlib's booster supports neither. Each tree is fitted to the gradients of the ensemble so far, one level per scan:
each partition aggregates gradients into a histogram for the smaller child of each split, Spark merges them, and the
larger child's histogram is derived by subtraction. All boosted fits on a training set share scans to grow their trees.
"""
