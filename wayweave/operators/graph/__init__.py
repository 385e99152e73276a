"""Distributed graph algorithms on edge tables of any size.

A graph is a DataFrame with these columns:

* ``edge``: a unique bigint;
* ``source`` and ``target``: non-null vertex ids;
* ``cost`` and ``reverse_cost``: doubles; a null or negative cost makes that direction impassable;
* ``place``: a Z-order key that sorts nearby edges together. It only affects performance.

Paths in road and river networks can be thousands of edges long, so one join per hop is far too
slow. Instead, Spark partitions the edges into *cells* of bounded size. Each task runs the algorithm
as far as it can within its cell, and Spark then shuffles the state of the *portals*, the boundary
vertices shared by several cells. The number of iterations depends on how many cells a path
crosses rather than how many edges it has.

* ``cells`` partitions a graph, and ``lanes`` distributes searches to its cells.
* ``frontier`` propagates searches between cells; ``search`` uses it to build search trees.
* ``overlay`` builds a cell hierarchy with ``shortcuts`` at each level, and ``landmarks`` bounds the remaining cost.
  ``routes`` uses both, and ``index`` stores both.
* ``components``, ``strong``, ``trees`` and ``sweep`` analyze graph structure.
"""
