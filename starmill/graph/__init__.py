"""Iterative algorithms on the bipartite user-movie graph, whose edges are ratings."""
